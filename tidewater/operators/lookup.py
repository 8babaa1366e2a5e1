"""Lookup joins of events against a dimension table.

The dimension is broadcast only after its size is measured and found under
a limit; above it the join shuffles both sides, and adaptive execution
splits any partition that a hot key makes oversized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
#: A filter of so many keys is sent to the dimension's source.
MOST_KEYS = 5000


def measured_bytes(df: DataFrame) -> int:
    """Bytes of the frame's values (strings by UTF-8 length, other types by
    an 8-byte bound per column), measured with one aggregate job."""
    sizes = []
    for name, dtype in df.dtypes:
        c = F.col(f"`{name}`")
        if dtype == "string":
            sizes.append(F.coalesce(F.octet_length(c), F.lit(0)) + F.lit(8))
        else:
            sizes.append(F.lit(8))
    total = df.select(sum(sizes[1:], sizes[0]).alias("b")).agg(F.sum("b")).first()[0]
    return int(total or 0)


def fits_broadcast(dim: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> bool:
    """Whether the dimension's measured size is under the broadcast limit."""
    return measured_bytes(dim) <= broadcast_limit


def lookup_join(events: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "left",
                broadcast_limit: int = DEFAULT_BROADCAST_LIMIT, broadcast: bool | None = None) -> DataFrame:
    """Join events to every matching dimension row (``how`` defaults to left:
    unmatched events are kept with NULL dimension columns).  ``broadcast``
    is a decision already taken with :func:`fits_broadcast` for this
    dimension; by default the dimension is measured now."""
    if broadcast is None:
        broadcast = fits_broadcast(dim, broadcast_limit)
    if broadcast:
        dim = F.broadcast(dim)
    return events.join(dim, on=list(on), how=how)


def rows_for(dim: DataFrame, events: DataFrame, key: str, most: int = MOST_KEYS) -> DataFrame:
    """The dimension's rows that ``events`` can meet.  Up to ``most``
    different keys go to the dimension's scan or database as a filter; with
    more, the whole dimension is read, which gives the same join."""
    keys = [r[0] for r in events.where(F.col(key).isNotNull()).select(key).distinct().limit(most + 1).collect()]
    return dim if len(keys) > most else dim.where(F.col(key).isin(keys))
