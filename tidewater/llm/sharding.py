"""Shards by rendezvous hashing.

Every record scores each shard with a hash of its key and the shard's
number, stretched by the shard's weight, and goes where its score is
highest.  A new shard only takes the records that it wins: none move
between the old ones, and each shard's share follows its weight.

A NULL key is a key like any other; equal keys share a shard.  An empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import documents

SHARDS = 40
#: Slots are numbered in this many parts of each shard.
SLOT_PARTS = 256


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, with the highest score for ``key``.

    With u uniform in (0, 1), the least of -ln(u) / weight falls on a
    shard with probability in proportion to its weight."""
    if not weights or min(weights) <= 0:
        raise ValueError("each shard needs a weight above 0")

    def wait(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("wait"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*[wait(s, w) for s, w in enumerate(weights)]))["shard"]


def with_slots(df: DataFrame, shard: str, key: str, slot: str = "slot") -> DataFrame:
    """Number each shard's rows from 0 without gaps.

    Rows are numbered within hash parts of a shard; the parts' counts, a
    small table, say where each part starts.  No task holds a shard."""
    part = F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(SLOT_PARTS)).alias("__part")
    rows = df.select("*", part)
    before = Window.partitionBy(shard).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.select(shard, part).groupBy(shard, "__part").count()
              .select(shard, "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start")))
    within = Window.partitionBy(shard, "__part").orderBy(key)
    return (rows.withColumn("__row", F.row_number().over(within))
            .join(starts, [shard, "__part"])
            .withColumn(slot, F.col("__start") + F.col("__row") - 1)
            .drop("__part", "__row", "__start"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard among 40, its place in it, and its shard were
    there one more.  Size is the text's bytes and 16 for the record."""
    text = F.coalesce("text", F.lit(""))
    placed = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))
    return with_slots(placed, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
