"""Synthetic records for load tests and demos.

Rows come from ``spark.range``; every random choice is
``pmod(xxhash64(seed, i, field), k)``, so a row depends only on the seed, its
index and the field, never on the number of tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Values the vehicle simulator draws from, four per field.
TELEMETRY_NUMS = [100, 200, 300, 400]
TELEMETRY_STATUS_WORDS = ["stop", "start", "drivering", "push"]
TELEMETRY_F2 = [10, 20, 30, 40]
TELEMETRY_F3 = [111.111, 222.222, 333.333, 444.444]


def draw(seed: int, field: str, choices: Sequence, i: Column | None = None) -> Column:
    """Uniform choice from ``choices``, keyed by seed, row index and field."""
    i = F.col("i") if i is None else i
    idx = F.pmod(F.xxhash64(F.lit(seed), i, F.lit(field)), F.lit(len(choices))).cast("int")
    return F.get(F.array(*[F.lit(c) for c in choices]), idx)


def indexed(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    return spark.range(0, n, 1, partitions).withColumnRenamed("id", "i")


def counter(spark: SparkSession, n: int, prefix: str = "element-", partitions: int | None = None) -> DataFrame:
    """Rows ``(i, value)`` with value ``prefix + i`` for i in 0..n-1."""
    return indexed(spark, n, partitions).select("i", F.concat(F.lit(prefix), F.col("i").cast("string")).alias("value"))


def telemetry(spark: SparkSession, n: int, vins: Sequence[str], seed: int = 0,
              partitions: int | None = None) -> DataFrame:
    """Typed vehicle records ``(i, num, ts, vin, statusKeyValueMap)``; ts is
    the generation time in epoch milliseconds."""
    return indexed(spark, n, partitions).select(
        "i",
        draw(seed, "num", TELEMETRY_NUMS).cast("bigint").alias("num"),
        F.unix_millis(F.current_timestamp()).alias("ts"),
        draw(seed, "vin", list(vins)).alias("vin"),
        F.struct(
            draw(seed, "f1", TELEMETRY_STATUS_WORDS).alias("f1"),
            draw(seed, "f2", TELEMETRY_F2).cast("int").alias("f2"),
            draw(seed, "f3", TELEMETRY_F3).cast("double").alias("f3"),
        ).alias("statusKeyValueMap"),
    )


def monitoring(spark: SparkSession, n: int, names: Sequence[str], types: Sequence[str], seed: int = 0,
               partitions: int | None = None) -> DataFrame:
    """Water-monitoring records ``(i, name, entry_time, name_manual_type,
    remark, update_time)``.  ``remark`` draws from ``types`` like
    ``name_manual_type``; both times are the generation time in epoch
    milliseconds as text."""
    now = F.unix_millis(F.current_timestamp()).cast("string")
    return indexed(spark, n, partitions).select(
        "i",
        draw(seed, "name", list(names)).alias("name"),
        now.alias("entry_time"),
        draw(seed, "name_manual_type", list(types)).alias("name_manual_type"),
        draw(seed, "remark", list(types)).alias("remark"),
        now.alias("update_time"),
    )
