"""Latest row per key.

``max_by`` over a struct of order columns is an ordinary aggregate with a
partial (map-side) step, so a key that holds a large share of the rows is
reduced on every task before the shuffle instead of landing whole on one
task, as a ``row_number`` window would.  Struct comparison puts NULL below
every value, so NULL order values rank lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                  payload: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Returns the key columns followed by ``payload`` (default: every other
    column, order columns included) of the chosen row."""
    key = list(key)
    payload = [c for c in df.columns if c not in key] if payload is None else list(payload)
    best = F.max_by(F.struct(*payload), F.struct(*order)).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in payload])


def changed_by_step(df: DataFrame, key: Sequence[str], order: Sequence[str], step: str, payload: Sequence[str]) -> DataFrame:
    """The rows that each step puts into a table of latest rows per key, when
    the steps are merged into it one after another by rising ``step``.

    A step is first reduced to its own latest row per key.  That row enters
    the table only if it comes after the one that the earlier steps left, so
    an old row that arrives late changes nothing.  Keys don't affect each
    other and run in parallel; a key has at most one row per step to go
    through.  Returns ``step``, the key and ``payload``, which includes
    ``order``."""
    rank = F.struct(*order)
    earlier = Window.partitionBy(*key).orderBy(step).rowsBetween(Window.unboundedPreceding, -1)
    merged = latest_by_key(df, [step, *key], order, payload).withColumn("_left", F.max(rank).over(earlier))
    return merged.where(F.col("_left").isNull() | (rank > F.col("_left"))).drop("_left")
