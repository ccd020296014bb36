"""Data-quality checks as DataFrames of violations.

A check passes when its violation DataFrame is empty.  ``check_report`` runs
a list of checks on one table with one aggregation pass for the column
checks plus one grouped pass per key check, and returns one row per check.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Every row whose ``column`` is null, all columns unchanged, repeats kept.

    An empty string or spaces are values, not nulls.
    """
    return df.where(F.col(column).isNull())


def accepted_values_violations(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """One row per distinct non-null value outside ``values`` (exact match), with
    ``n`` its number of rows.  Null is not a violation."""
    outside = F.col(column).isNotNull() & ~F.col(column).isin(values)
    return (df.where(outside).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumnRenamed(column, "value"))


def unique_key_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Key values on two or more rows, with ``n`` their row count.

    Nulls group together, so all-null keys are one key.
    """
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


@dataclass(frozen=True)
class Check:
    """One declared check: ``kind`` is not_null, accepted_values or unique."""

    name: str
    kind: str
    columns: tuple[str, ...]
    values: tuple[str, ...] = field(default_factory=tuple)


def not_null(column: str) -> Check:
    return Check(f"not_null_{column}", "not_null", (column,))


def accepted_values(column: str, values: list[str]) -> Check:
    return Check(f"accepted_values_{column}", "accepted_values", (column,), tuple(values))


def unique_combination(columns: list[str]) -> Check:
    return Check("unique_" + "_".join(columns), "unique", tuple(columns))


def _failure_count(check: Check):
    column = F.col(check.columns[0])
    if check.kind == "not_null":
        return F.count_if(column.isNull())
    if check.kind == "accepted_values":
        outside = column.isNotNull() & ~column.isin(list(check.values))
        return F.count_distinct(F.when(outside, column))
    raise ValueError(f"not a column check: {check.kind}")


def check_report(df: DataFrame, table_name: str, checks: list[Check]) -> DataFrame:
    """(table_name, check_name, failures, passed) for each check, in order.

    Failures are rows for not-null checks, distinct values for accepted-value
    checks and distinct repeated keys for uniqueness checks.
    """
    parts = []
    column_checks = [c for c in checks if c.kind in ("not_null", "accepted_values")]
    if column_checks:
        one_row = df.agg(*[_failure_count(c).cast("bigint").alias(f"_c{i}")
                           for i, c in enumerate(column_checks)])
        stacked = one_row.select(F.inline(F.array(*[
            F.struct(F.lit(c.name).alias("check_name"), F.col(f"_c{i}").alias("failures"))
            for i, c in enumerate(column_checks)])))
        parts.append(stacked)
    for c in checks:
        if c.kind == "unique":
            repeated = unique_key_violations(df, list(c.columns))
            parts.append(repeated.agg(F.count(F.lit(1)).alias("failures"))
                         .select(F.lit(c.name).alias("check_name"), "failures"))
        elif c.kind not in ("not_null", "accepted_values"):
            raise ValueError(f"unknown check kind: {c.kind}")
    report = reduce(DataFrame.unionByName, parts)
    return report.select(
        F.lit(table_name).alias("table_name"),
        F.col("check_name"),
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )
