"""Console output for streaming jobs.

``print_rows`` prints every row on the executors' standard output, where a
stream's own console lines belong, without collecting anything on the
driver.  ``show_batch`` prints a bounded preview on the driver, as Spark's
console sink does.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def print_rows(df: DataFrame, column: str) -> None:
    """Print one text column, one line per row, on the executors.

    The printing function is defined here so that it travels to the
    executors by value; they need no copy of this package."""
    def print_partition(rows: Iterable) -> None:
        for row in rows:
            print(row[0])

    df.select(column).foreachPartition(print_partition)


def show_batch(df: DataFrame, batch_id: int, rows: int = 20) -> None:
    """A bounded driver-side preview of a micro-batch."""
    print(f"-------------------------------------------\nBatch: {batch_id}\n"
          f"-------------------------------------------")
    df.show(rows, truncate=False)
