"""Whitening of embeddings: principal components with unit variance.

A vector's entries c become the integers floor(1024 c) + 100000, so that sums
over any number of tasks are exact.  The components come from a QR
decomposition of the centred rows by shifted Cholesky steps:

1. Tasks sum up the rows' Gram matrix.  Its Cholesky factor, with a small
   shift that keeps it positive, makes the rows nearly orthogonal.
2. Twice more, the rows are solved against the factors so far and their Gram
   matrix gives the next one.  The product of the factors is R.
3. The singular values and vectors of R are those of the rows, without the
   squared condition number that the covariance matrix would have.

Only matrices of dimension by dimension reach the driver and the tasks.

Rows whose vector is NULL or holds NULL or non-finite entries are left out;
vectors of different length are an error.  A component without variance has
NULL for ``whitened``, as has ``explained`` if no vector differs.  Equal rows
count each; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import run_dir

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
STEPS = 3
#: Relative to the trace: added to a Gram matrix, and taken for no variance.
SHIFT, NO_VARIANCE = 1e-12, 1e-14

GRAM = pa.schema([("row", pa.int32()), ("sums", pa.list_(pa.float64()))])
GRAM_DDL = "row int, sums array<double>"
RESULT_DDL = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double, distance double")


def integers(vector: Column) -> Column:
    """The entries as integers; NULL for a vector that can't be used."""
    entries = vector.cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(entries, lambda c: F.floor(c * SCALE) + OFFSET))


def centred(part: pa.RecordBatch, n: int, total: np.ndarray) -> np.ndarray:
    """n times each row less the sums, which is exact."""
    return part["x"].flatten().to_numpy().reshape(-1, len(total)) * n - total


def solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular factor."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def gram(vectors: DataFrame, n: int, total: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """The Gram matrix of the centred rows, solved against ``factors``."""

    def partial(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros((len(total), len(total)))
        for part in parts:
            rows = centred(part, n, total) / n
            for factor in factors:
                rows = solve(rows, factor)
            own += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(own)), pa.int32()), pa.array(list(own), GRAM[1].type)], schema=GRAM)

    def summed(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[int, np.ndarray] = {}
        for part in parts:
            for row, sums in zip(part["row"].to_pylist(), part["sums"], strict=True):
                own[row] = own.get(row, 0) + sums.values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(own.keys(), pa.int32()), pa.array(own.values(), GRAM[1].type)], schema=GRAM)

    rows = vectors.select("x").mapInArrow(partial, GRAM_DDL).repartition("row").mapInArrow(summed, GRAM_DDL).collect()
    return np.array([r["sums"] for r in sorted(rows)])


def triangle(matrix: np.ndarray, shift: float = 0.0) -> np.ndarray:
    """The upper Cholesky factor, with a shift if it needs one."""
    try:
        return np.linalg.cholesky(matrix + shift * np.trace(matrix) * np.eye(len(matrix))).T
    except np.linalg.LinAlgError:
        return triangle(matrix, max(10 * shift, SHIFT))


def components(vectors: DataFrame, n: int, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All variances, falling, and their unit vectors as rows."""
    factors: list[np.ndarray] = []
    product = np.eye(len(total))
    for step in range(STEPS):
        matrix = gram(vectors, n, total, factors)
        if not matrix.any():
            return np.zeros(len(total)), product
        factors.append(triangle(matrix, 0.0 if step else SHIFT))
        product = factors[-1] @ product
    _, lengths, directions = np.linalg.svd(product)
    largest = np.take_along_axis(directions, np.abs(directions).argmax(axis=1)[:, None], axis=1)
    return lengths**2 / n, directions * np.sign(largest)


def whiten(rows: DataFrame, key: str, vector: str, count: int = COMPONENTS) -> DataFrame:
    """A row for each vector and each of the first ``count`` components.

    ``deviation`` is the squared distance from the mean times n squared, in
    the integers' units, and NULL where it exceeds 64 bits; ``distance`` is
    the distance itself.  ``identity_error`` tells how far the covariance of
    the whitened values is from the identity, at most."""
    spark, folder = rows.sparkSession, run_dir(rows.sparkSession, "whitening")
    (rows.select(F.col(key).alias("vec_id"), integers(F.col(vector)).alias("x")).where("x is not null")
     .write.parquet(f"{folder}/integers"))
    vectors = spark.read.schema("vec_id long, x array<long>").parquet(f"{folder}/integers")
    sums = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col"), F.count("*")).sort("pos").collect()
    n = vectors.count()
    if not sums:
        return spark.createDataFrame([], RESULT_DDL)
    if any(r[2] != n for r in sums):
        raise ValueError("the vectors differ in length")
    total = np.array([r[1] for r in sums])

    variances, directions = components(vectors, n, total)
    count = min(count, len(total))
    used = int((variances[:count] > NO_VARIANCE * variances.sum()).sum())
    weights = directions[:used].T / np.sqrt(variances[:used])

    def project(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            exact = centred(part, n, total)
            rough = (exact.astype(float)**2).sum(axis=1)
            fits = rough < 2.0**63 * (1 - 1e-9)
            yield pa.RecordBatch.from_arrays(
                [part["vec_id"], pa.array((exact**2).sum(axis=1), mask=~fits), pa.array(np.sqrt(rough) / n),
                 *(exact / n @ weights).T], names=["vec_id", "deviation", "distance", *(f"w{i}" for i in range(used))])

    names = [f"w{i}" for i in range(used)]
    (vectors.mapInArrow(project, ", ".join(["vec_id long, deviation long, distance double", *(f"{w} double" for w in names)]))
     .write.parquet(f"{folder}/whitened"))
    whitened = spark.read.parquet(f"{folder}/whitened")
    errors = [F.abs(F.covar_pop(a, b) - int(a == b)) for i, a in enumerate(names) for b in names[i:]]
    error = max(whitened.agg(*errors).first()) if errors else None
    share = [float(v / variances.sum()) if used else None for v in variances[:count]]
    each = F.inline(F.array(*[F.struct(
        F.lit(i + 1).alias("component"), (F.col(names[i]) if i < used else F.lit(None).cast("double")).alias("whitened"),
        F.lit(share[i]).cast("double").alias("explained")) for i in range(count)]))
    return whitened.select("*", each).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).cast("double").alias("identity_error"), "distance")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of embeddings, whitened."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
