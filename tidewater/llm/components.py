"""Connected components of an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.files import batches
from tidewater.session import run_dir

#: At most so many edges are joined by one task, 256 KB of them; rounds of
#: shuffles would take minutes for what that task does at once.
LAST_EDGES = 1 << 14
MERGES = pa.schema([("node", pa.int64()), ("into", pa.int64())])


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _joined(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of a few edges with the smallest one that it reaches."""
    into: dict[int, int] = {}

    def root(node: int) -> int:
        while into.setdefault(node, node) != node:
            into[node] = node = into[into[node]]
        return node

    for part in parts:
        for ends in zip(part["a"].to_pylist(), part["b"].to_pylist(), strict=True):
            low, high = sorted(map(root, ends))
            into[high] = low
    yield from batches(((node, root(node)) for node in list(into)), MERGES)


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (a, b); the component is
    its smallest node.

    Each round merges every node into its neighbour of lowest random rank,
    itself included, which at least about halves what is left, until one task
    can join the last few edges.  The rounds' tables are written to the shared
    folder, so no plan grows and a lost executor costs one task."""
    spark, folder = edges.sparkSession, run_dir(edges.sparkSession, "components")
    left = _stored(edges.where("a <> b").distinct(), f"{folder}/edges-0")
    merges: list[DataFrame] = []
    while count := left.count():
        level = len(merges) + 1
        if count <= LAST_EDGES:
            merges.append(_stored(left.coalesce(1).mapInArrow(_joined, "node long, into long"), f"{folder}/merge-{level}"))
            break
        both = left.union(left.select("b", "a")).union(left.select("a", "a")).union(left.select("b", "b"))
        lowest = F.min(F.struct(F.xxhash64("b", F.lit(level)), "b"))["b"]
        into = _stored(both.groupBy(F.col("a").alias("node")).agg(lowest.alias("into")), f"{folder}/merge-{level}")
        for end in ("a", "b"):
            left = left.join(into, F.col(end) == F.col("node")).withColumn(end, F.col("into")).drop("node", "into")
        left = _stored(left.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                       f"{folder}/edges-{level}")
        merges.append(into)
    if not merges:
        return spark.createDataFrame([], "node long, component long")
    roots = merges.pop()
    while merges:
        last = roots.select(F.col("node").alias("mid"), F.col("into").alias("root"))
        roots = (merges.pop().join(last, F.col("into") == F.col("mid"), "left")
                 .select("node", F.coalesce("root", "into").alias("into")))
    roots = _stored(roots, f"{folder}/roots")
    names = roots.groupBy("into").agg(F.min("node").alias("component"))
    return roots.join(names, "into").select("node", "component")
