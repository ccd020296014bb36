"""The weekday refresh: delivered feeds in, two checked result tables out.

Steps, each safe to rerun:

1. ``load``: read the three feeds from their delivered lines, reject
   malformed files whole, and replace the typed countries, airports and
   runways tables.
2. ``country_rankings``: publish the airport_counts view and replace the
   country_rankings table.
3. ``runway_extremes``: publish the ranked_runways view and replace the
   runway_extremes table.
4. ``checks``: run the ten declared checks on the stored tables.

Every table replacement is a fresh write followed by one catalog switch
(``aerotally.sources.catalog``), so a run stopped anywhere leaves each table
at its previous or its new complete version, and a rerun ends exactly as a
clean run would.  Failing checks are reported, not raised, unless asked.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.plans import models, quality, views
from aerotally.sources import catalog
from aerotally.sources.csv_files import feed_lines_from_files
from aerotally.sources.feeds import BLOCK_LINES, FeedLoad

STEPS = ("load", "country_rankings", "runway_extremes", "checks")
# Independent table builds submitted as concurrent Spark jobs.
MAX_CONCURRENT_BUILDS = 4
INPUT_TABLES = ("countries", "airports", "runways")
RESULT_TABLES = ("country_rankings", "runway_extremes")


class ChecksFailed(RuntimeError):
    pass


@dataclass
class Built:
    """A stored result and the report of its declared checks."""

    rows: DataFrame
    report: DataFrame


def run_concurrently(builds: list[Callable[[], object]]) -> list[object]:
    """Runs independent builds as concurrent Spark jobs; the first error is raised
    after all have finished, so no build is left half-submitted."""
    if len(builds) <= 1:
        return [build() for build in builds]
    with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_BUILDS, len(builds))) as pool:
        futures = [pool.submit(build) for build in builds]
    return [future.result() for future in futures]


def load_feeds(feed_lines: DataFrame, namespace: str | None = None,
               block_lines: int = BLOCK_LINES) -> FeedLoad:
    """Loads every delivered file and replaces the three typed input tables."""
    load = FeedLoad(feed_lines, block_lines)
    run_concurrently([
        (lambda feed=feed: catalog.publish_table(load.table(feed), feed, namespace))
        for feed in INPUT_TABLES])
    return load


def register_inputs(spark: SparkSession, locations: dict[str, str],
                    namespace: str | None = None) -> None:
    """Points the input table names at existing typed data (no copy)."""
    for name, location in locations.items():
        catalog.point_table(spark, name, location, namespace)


def stored_inputs(spark: SparkSession, namespace: str | None = None) -> dict[str, DataFrame]:
    return {name: catalog.read_table(spark, name, namespace) for name in INPUT_TABLES}


def build_country_rankings(spark: SparkSession, namespace: str | None = None,
                           table: str = "country_rankings") -> Built:
    """Publishes the airport_counts view, replaces the rankings table, checks it."""
    view = views.publish(spark, "airport_counts", namespace)
    stored = catalog.publish_table(models.country_rankings(view), table, namespace)
    return Built(models.sort_rankings(stored),
                 quality.result_report("country_rankings", stored))


def build_runway_extremes(spark: SparkSession, namespace: str | None = None,
                          table: str = "runway_extremes") -> Built:
    """Publishes the ranked_runways view, replaces the extremes table, checks it.

    The view costs nothing until it is read; the extremes come from one summary per
    airport ident, not from numbering all runways.
    """
    views.publish(spark, "ranked_runways", namespace)
    inputs = stored_inputs(spark, namespace)
    extremes = models.runway_extremes(inputs["runways"], inputs["airports"], inputs["countries"])
    stored = catalog.publish_table(extremes, table, namespace)
    return Built(models.sort_extremes(stored), quality.result_report("runway_extremes", stored))


def check_stored(spark: SparkSession, namespace: str | None = None) -> DataFrame:
    """The ten declared checks on the stored result tables."""
    return quality.declared_report(
        catalog.read_table(spark, "country_rankings", namespace),
        catalog.read_table(spark, "runway_extremes", namespace))


def build_marts(spark: SparkSession, namespace: str | None = None,
                raise_on_failure: bool = False) -> DataFrame:
    """Builds both results from the stored inputs and returns the ten checks.

    A failing check in one result does not stop the other from being built.
    """
    run_concurrently([lambda: build_country_rankings(spark, namespace),
                      lambda: build_runway_extremes(spark, namespace)])
    return _finish(check_stored(spark, namespace), raise_on_failure)


def _finish(report: DataFrame, raise_on_failure: bool) -> DataFrame:
    if raise_on_failure:
        failed = report.where(~F.col("passed")).select("table_name", "check_name").collect()
        if failed:
            raise ChecksFailed(", ".join(f"{r.table_name}.{r.check_name}" for r in failed))
    return report


def full_refresh(spark: SparkSession, feed_lines: DataFrame, namespace: str | None = None,
                 steps: tuple[str, ...] = STEPS, raise_on_failure: bool = False,
                 block_lines: int = BLOCK_LINES) -> DataFrame | None:
    """Runs ``steps`` of the refresh in order; returns the check report when
    the checks step runs."""
    unknown = set(steps) - set(STEPS)
    if unknown:
        raise ValueError(f"unknown refresh steps: {sorted(unknown)}")
    catalog.ensure_namespace(spark, namespace)
    if "load" in steps:
        load_feeds(feed_lines, namespace, block_lines)
    builds = []
    if "country_rankings" in steps:
        builds.append(lambda: build_country_rankings(spark, namespace))
    if "runway_extremes" in steps:
        builds.append(lambda: build_runway_extremes(spark, namespace))
    run_concurrently(builds)
    if "checks" in steps:
        return _finish(check_stored(spark, namespace), raise_on_failure)
    return None


def full_refresh_from_files(spark: SparkSession, paths_by_feed: dict[str, list[str] | str],
                            namespace: str | None = None,
                            raise_on_failure: bool = False) -> DataFrame:
    """The refresh over CSV files on storage instead of delivered lines,
    e.g. ``{"countries": "in/countries*.csv", "airports": ..., "runways": ...}``."""
    lines = None
    for feed, paths in paths_by_feed.items():
        part = feed_lines_from_files(spark, paths, feed)
        lines = part if lines is None else lines.unionByName(part)
    return full_refresh(spark, lines, namespace, raise_on_failure=raise_on_failure)


def checked_promotion(spark: SparkSession, namespace: str | None = None) -> DataFrame:
    """Builds both results aside, checks them, and publishes only those that pass.

    Candidates are stored as ``<name>_candidate``; a result whose checks all
    pass is published by pointing the published table at the candidate's
    data (no copy).  A failing result leaves the published table as it was.
    Returns (table_name, failed_checks, promoted).
    """
    built = {
        "country_rankings": build_country_rankings(spark, namespace, "country_rankings_candidate"),
        "runway_extremes": build_runway_extremes(spark, namespace, "runway_extremes_candidate"),
    }
    rows = []
    for name, result in built.items():
        failed = result.report.where(F.col("failures") > 0).count()
        promoted = failed == 0
        if promoted:
            location = catalog.table_location(spark, f"{name}_candidate", namespace)
            catalog.point_table(spark, name, location, namespace)
        rows.append((name, failed, promoted))
    return spark.createDataFrame(rows, "table_name string, failed_checks bigint, promoted boolean")


def table_row_counts(spark: SparkSession, namespaces: list[str],
                     names: tuple[str, ...] = INPUT_TABLES + RESULT_TABLES) -> DataFrame:
    """(namespace, table_name, row_count) for each stored table."""
    parts = [catalog.read_table(spark, name, ns).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(ns).alias("namespace"), F.lit(name).alias("table_name"),
                     F.col("row_count").cast("bigint"))
             for ns in namespaces for name in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
