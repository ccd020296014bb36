"""The ten checks declared on the two published results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from aerotally.operators.checks import (
    Check,
    accepted_values,
    check_report,
    not_null,
    unique_combination,
)

# checks on runway_extremes, in declaration order
RUNWAY_EXTREMES_CHECKS: list[Check] = [
    not_null("country_name"),
    not_null("airport_name"),
    not_null("length_ft"),
    not_null("runway_type"),
    accepted_values("runway_type", ["longest", "shortest"]),
    unique_combination(["country_name", "runway_type"]),
]

# checks on country_rankings, in declaration order
COUNTRY_RANKINGS_CHECKS: list[Check] = [
    not_null("country_code"),
    not_null("country_name"),
    not_null("airport_count"),
    not_null("rank_category"),
]

DECLARED_CHECKS = {
    "runway_extremes": RUNWAY_EXTREMES_CHECKS,
    "country_rankings": COUNTRY_RANKINGS_CHECKS,
}


def result_report(table_name: str, df: DataFrame) -> DataFrame:
    return check_report(df, table_name, DECLARED_CHECKS[table_name])


def declared_report(country_rankings: DataFrame, runway_extremes: DataFrame) -> DataFrame:
    """All ten checks: (table_name, check_name, failures, passed)."""
    return reduce(DataFrame.unionByName, [
        result_report("runway_extremes", runway_extremes),
        result_report("country_rankings", country_rankings),
    ])
