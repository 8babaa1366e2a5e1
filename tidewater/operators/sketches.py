"""Mergeable sketches: distinct counts and quantiles.

Both aggregates keep a bounded summary per group and per task and merge
summaries after the shuffle, so a hot group costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# HLL with 2**14 registers: relative standard error about 0.8%; below a
# few hundred distinct values the sketch keeps exact coupons.
DEFAULT_LG_K = 14
# Rank error of percentile_approx is at most 1/accuracy of the group size.
DEFAULT_ACCURACY = 10_000


def approx_distinct(col: Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-null values.

    The sketch takes a 64-bit hash of each value: the sketch library skips
    empty strings, which are values like any other here."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(col.isNotNull(), F.xxhash64(col)), lg_k))


def approx_quantiles(col: Column, qs: Sequence[float], accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Values of the group at the given quantiles (each a value that occurs,
    with rank within size/accuracy of the exact rank)."""
    return F.percentile_approx(col, list(qs), accuracy)
