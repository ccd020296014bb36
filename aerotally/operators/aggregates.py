"""Counting operators. All aggregate partially before the shuffle, so a group
that holds a third of the rows still costs one small buffer per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_non_null(df: DataFrame, by: list[str], column: str, alias: str) -> DataFrame:
    """Per group, the number of rows whose ``column`` is not null (repeats counted)."""
    return df.groupBy(*by).agg(F.count(F.col(column)).alias(alias))


def count_per_group(df: DataFrame, by: list[str], alias: str) -> DataFrame:
    """Per group, the number of rows (repeats counted)."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(alias))


def having_min_count(counts: DataFrame, count_column: str, min_count: int) -> DataFrame:
    return counts.where(F.col(count_column) >= min_count)


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows of ``df``, nulls and repeats included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))
