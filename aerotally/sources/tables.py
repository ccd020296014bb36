"""Typed input tables stored as parquet, one folder (or file) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerotally import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "countries").select(
        *schemas.column_names(schemas.COUNTRY_COLUMNS))


def read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airports").select(
        *schemas.column_names(schemas.AIRPORT_COLUMNS))


def read_runways(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "runways").select(
        *schemas.column_names(schemas.RUNWAY_COLUMNS))


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines").select(
        *schemas.column_names(schemas.FEED_LINE_COLUMNS))
