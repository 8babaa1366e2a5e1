"""Column expressions over text that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]+"
#: Bits of the table behind :func:`maybe_among`; 4 MB for each task.
FILTER_BITS = 1 << 25


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often
    ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def maybe_among(key: Column, keys: DataFrame) -> Column:
    """True for all values in the one column of ``keys`` and few others, so
    that most other rows needn't move for a join.

    The keys set bits of a table that every task holds.  Its size is fixed:
    with many more keys than bits it is true for every value."""

    def place(value: Column) -> tuple[Column, Column]:
        bit = F.pmod(F.xxhash64(value), F.lit(FILTER_BITS))
        return F.shiftright(bit, 6).cast("int"), (bit % 64).cast("int")

    at, bit = place(keys[keys.columns[0]])
    words = keys.groupBy(at.alias("at")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("word"))
    every = keys.sparkSession.range(FILTER_BITS // 64).select(F.col("id").cast("int").alias("at")).join(words, "at", "left")
    table = every.agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("t")).select(F.col("t.word")).scalar()
    at, bit = place(key)
    return F.coalesce(F.getbit(F.get(table, at), bit) == 1, F.lit(False))


def fold_case(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def words(text: Column, separator: str = SPACE) -> Column:
    """The words between separators; NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def windows(items: Column, width: int) -> Column:
    """A 64-bit hash for each run of ``width`` consecutive items.  Items are picked
    one by one, as ``slice`` copies the whole array each time."""
    def hashes(x: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(x) - width),
                           lambda i: F.xxhash64(*[F.get(x, i + k) for k in range(width)]))
        return F.when(F.size(x) >= width, runs).otherwise(F.array().cast("array<bigint>"))

    return let(items, hashes)


def covered(starts: Column, width: int) -> Column:
    """How many positions the windows at the ascending ``starts`` cover."""
    steps = F.transform(starts, lambda s, k: F.least(F.lit(width), F.coalesce(F.get(starts, k + 1) - s, F.lit(width))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)
