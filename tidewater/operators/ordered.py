"""Order-dependent scans that stay parallel under skew.

A window partitioned by a key that holds a third of the rows runs on one
task; one with no key at all runs on one task for the whole table.  The
scans here cut each key's order range into fixed-width buckets
(``order div width``), so a window group never holds more than ``width``
distinct order values.  Each bucket then takes a carry-in from the buckets
before it, computed by the same scan over the per-bucket summaries with
buckets 2**21 times wider; after two levels a key has at most 2**22
summaries left for the 64-bit range, so even sparse order values never
gather in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Order values per window group at each level, and the point where the
# remaining per-bucket summaries are few enough (at most 2**22 per group
# over the 64-bit range) to order in one task.
DEFAULT_WIDTH = 1 << 21
BOUNDED_FROM_WIDTH = 1 << 42


def _bucket(order: str, width: int):
    # Integer division: non-decreasing in the order value, exact for 64-bit.
    return F.expr(f"`{order}` div {int(width)}")


def _names(width: int, *names: str) -> tuple[str, ...]:
    level = width.bit_length()
    return tuple(f"_{n}{level}" for n in names)


def _wider(width: int) -> int:
    return min(width * DEFAULT_WIDTH, 1 << 62)


def _bounded(rows_from_width: int | None) -> bool:
    """Rows that are per-bucket summaries of buckets at least 2**42 wide
    number at most 2**22 per group: one task can order them."""
    return rows_from_width is not None and rows_from_width >= BOUNDED_FROM_WIDTH


def prior_max(df: DataFrame, group: Sequence[str], order: str, value: str, out: str,
              width: int = DEFAULT_WIDTH, _rows_from_width: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same group with a
    lower ``order`` (NULL for the first).  ``order`` must be unique within a
    group.

    The carry into a bucket (the maximum over all earlier buckets) is the
    same scan over the per-bucket summaries with buckets 2**21 times wider,
    so no window ever holds more than a bucket's rows."""
    group = list(group)
    frame = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    if _bounded(_rows_from_width):
        return df.withColumn(out, F.max(value).over(frame))
    bucket, inner_c, bmax, bord, carry_c = _names(width, "bucket", "inner", "bmax", "bord", "carry")
    b = df.withColumn(bucket, _bucket(order, width))
    w = Window.partitionBy(*group, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = b.withColumn(inner_c, F.max(value).over(w))
    summary = b.groupBy(*group, bucket).agg(F.max(value).alias(bmax), F.max(order).alias(bord))
    scanned = prior_max(summary, group, bord, bmax, carry_c, _wider(width), _rows_from_width=width)
    joined = inner.join(scanned.select(*group, bucket, carry_c), on=[*group, bucket], how="left")
    return joined.withColumn(out, F.greatest(inner_c, carry_c)).drop(bucket, inner_c, carry_c)


def previous_value(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, out: str,
                   width: int = DEFAULT_WIDTH, _rows_from_width: int | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the row just before in the same group, by
    ``order`` (a numeric first column, then tie breakers); NULL for the
    first row of a group.

    The carry into a bucket (the last value of the previous non-empty
    bucket) is the same scan over the per-bucket summaries with buckets
    2**21 times wider, so no window ever holds more than a bucket's rows."""
    group, order = list(group), list(order)
    if _bounded(_rows_from_width):
        return df.withColumn(out, F.lag(value).over(Window.partitionBy(*group).orderBy(*order)))
    bucket, inner_c, first_c, last_c, bord, carry_c = _names(width, "bucket", "inner", "first", "last", "bord", "carry")
    b = df.withColumn(bucket, _bucket(order[0], width))
    w = Window.partitionBy(*group, bucket).orderBy(*order)
    inner = b.withColumn(inner_c, F.lag(value).over(w)).withColumn(first_c, F.row_number().over(w) == 1)
    summary = b.groupBy(*group, bucket).agg(F.max_by(F.col(value), F.struct(*order)).alias(last_c),
                                            F.max(order[0]).alias(bord))
    scanned = previous_value(summary, group, [bord], last_c, carry_c, _wider(width), _rows_from_width=width)
    joined = inner.join(scanned.select(*group, bucket, carry_c), on=[*group, bucket], how="left")
    result = F.when(F.col(first_c), F.col(carry_c)).otherwise(F.col(inner_c))
    return joined.withColumn(out, result).drop(bucket, inner_c, first_c, carry_c)


def next_value(df: DataFrame, order: str, out: str, width: int = DEFAULT_WIDTH,
               _rows_from_width: int | None = None) -> DataFrame:
    """Add ``out``: the least ``order`` value greater than this row's, over
    the whole frame (``order`` distinct, 64-bit); NULL for the greatest.

    Rows are bucketed by ``order div width`` and scanned within buckets; the
    next value after a bucket is the least value of the next non-empty
    bucket, found by the same scan over the per-bucket minima with buckets
    ``2**21`` times wider.  Each level divides the 64-bit range again, so
    after two levels at most 2**22 bucket minima remain, and only those are
    ordered in a single task."""
    if _bounded(_rows_from_width):
        # A bounded number of bucket minima: one task orders them.
        return df.withColumn(out, F.lead(order).over(Window.orderBy(order)))
    bucket, inner_c, bmin, carry_c = _names(width, "bucket", "inner", "bmin", "carry")
    b = df.withColumn(bucket, _bucket(order, width))
    inner = b.withColumn(inner_c, F.lead(order).over(Window.partitionBy(bucket).orderBy(order)))
    summary = b.groupBy(bucket).agg(F.min(order).alias(bmin))
    scanned = next_value(summary, bmin, carry_c, _wider(width), _rows_from_width=width)
    joined = inner.join(scanned.select(bucket, carry_c), on=bucket, how="left")
    return joined.withColumn(out, F.coalesce(inner_c, carry_c)).drop(bucket, inner_c, carry_c)


def with_row_index(df: DataFrame, out: str = "row_index") -> DataFrame:
    """Add a 0-based index in the frame's current row order (partition by
    partition), like ``zipWithIndex``.

    One small job counts rows per input partition; the start of each
    partition is joined back as a broadcast table of one row per partition.
    The frame's partitioning must be deterministic (a file scan is)."""
    spark: SparkSession = df.sparkSession
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = sorted(tuple(r) for r in tagged.groupBy("_pid").count().collect())
    starts, acc = [], 0
    for pid, n in counts:
        starts.append((pid, acc))
        acc += n
    start_df = spark.createDataFrame(starts or [(0, 0)], "_pid long, _start long")
    out_df = tagged.join(F.broadcast(start_df), "_pid", "left")
    return out_df.withColumn(out, F.col("_start") + F.col("_local")).drop("_mid", "_pid", "_local", "_start")


def exact_kth_smallest(df: DataFrame, col: str, k: int, bits_per_pass: int = 16) -> int | None:
    """The k-th smallest (1-based) value of an integer column, exactly.

    Each pass counts rows per sub-range of the current range (at most
    ``2**bits_per_pass`` counts reach the driver) and narrows to the
    sub-range holding rank k, so no pass moves the values themselves."""
    stats = df.agg(F.min(col), F.max(col), F.count(col)).first()
    lo, hi, n = stats[0], stats[1], stats[2]
    if n == 0 or k < 1 or k > n:
        return None
    below = 0
    while lo < hi:
        span = hi - lo + 1
        step = -(-span // (1 << bits_per_pass))
        part = df.where(F.col(col).between(lo, hi)).groupBy(
            F.expr(f"(`{col}` - {int(lo)}) div {int(step)}").alias("b")).count()
        for b, c in sorted(tuple(r) for r in part.collect()):
            if below + c >= k:
                lo, hi = lo + b * step, min(hi, lo + (b + 1) * step - 1)
                break
            below += c
    return lo
