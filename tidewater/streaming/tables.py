"""Catalog tables written by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def create_table(spark: SparkSession, name: str, columns_ddl: str, location: str) -> None:
    """Create a Parquet table at ``location`` if it does not exist."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet LOCATION '{location}'")


def insert_by_position(df: DataFrame, table: str) -> None:
    """Append a query's rows to an existing table, matching columns by
    position, not by name (``INSERT INTO t SELECT ...``)."""
    df.write.insertInto(table)
