"""Runnable jobs: each takes a ``SparkSession`` and the folder holding the
input tables (``<data_dir>/<table>.parquet``) and returns a DataFrame.

Jobs that store results write them to the session's catalog and warehouse
(see ``aerotally.sources.catalog``); all others are lazy plans.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.labels import band_label
from aerotally.functions.schedule import next_weekday_run
from aerotally.operators import aggregates, checks
from aerotally.operators.ranking import group_extremes, rank_bands, rank_by_measure
from aerotally.plans import (audits, delivery_audits, history, incremental, models, refresh,
                             reports, views)
from aerotally.session import durable
from aerotally.sources import catalog, feeds, tables

# Surface codes a runway row may carry without being reported, compared exactly.
PLAIN_SURFACE_CODES = ["ASP", "CON", "TURF", "GRASS", "GRVL", "DIRT", "WATER"]


def _inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    readers = {
        "countries": tables.read_countries,
        "airports": tables.read_airports,
        "runways": tables.read_runways,
        "feed_lines": tables.read_feed_lines,
    }
    return [readers[n](spark, data_dir) for n in names]


# ---------------------------------------------------------------- staging


def stage_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    (airports,) = _inputs(spark, data_dir, "airports")
    return models.stage_airports(airports)


def stage_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    (countries,) = _inputs(spark, data_dir, "countries")
    return models.stage_countries(countries)


def stage_runways(spark: SparkSession, data_dir: str) -> DataFrame:
    (runways,) = _inputs(spark, data_dir, "runways")
    return models.stage_runways(runways)


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    (airports,) = _inputs(spark, data_dir, "airports")
    return models.airport_columns(models.stage_airports(airports))


def star_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every runway column passed on unchanged as a named intermediate result."""
    (runways,) = _inputs(spark, data_dir, "runways")
    staged = models.stage_runways(runways)
    return staged.select("*")


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    (runways,) = _inputs(spark, data_dir, "runways")
    return models.measured_runways(models.stage_runways(runways))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    (runways,) = _inputs(spark, data_dir, "runways")
    return aggregates.row_count(runways)


# ---------------------------------------------------------------- joins


def join_airport_country(spark: SparkSession, data_dir: str) -> DataFrame:
    airports, countries = _inputs(spark, data_dir, "airports", "countries")
    return models.join_airport_country(airports, countries)


def join_runway_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    runways, airports = _inputs(spark, data_dir, "runways", "airports")
    return models.join_runway_airport(runways, airports)


def join_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    runways, airports, countries = _inputs(spark, data_dir, "runways", "airports", "countries")
    return models.join_three_way(runways, airports, countries)


# ---------------------------------------------------------------- country counts and ranks


def _airport_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    airports, countries = _inputs(spark, data_dir, "airports", "countries")
    return models.airport_counts(models.stage_airports(airports),
                                 models.stage_countries(countries))


def airport_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _airport_counts(spark, data_dir)


def count_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null idents per (country_code, country_name) over the airport-country pairs."""
    airports, countries = _inputs(spark, data_dir, "airports", "countries")
    pairs = models.join_airport_country(airports, countries)
    return aggregates.count_non_null(pairs, ["country_code", "country_name"], "ident",
                                     "airport_count")


def rank_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_by_measure(_airport_counts(spark, data_dir), "airport_count",
                           desc_name="rank_desc", asc_name=None)


def rank_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_by_measure(_airport_counts(spark, data_dir), "airport_count",
                           desc_name=None, asc_name="rank_asc")


def case_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country with its band label (or null) from its two ranks."""
    ranked = rank_by_measure(_airport_counts(spark, data_dir), "airport_count")
    return ranked.select("country_code", "country_name", "airport_count",
                         band_label(F.col("rank_desc"), F.col("rank_asc"), 3, 10)
                         .alias("rank_category"))


def filter_either_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    banded = rank_bands(_airport_counts(spark, data_dir), "airport_count", 3, 10,
                        keep_ranks=True)
    return banded.select("country_code", "country_name", "airport_count",
                         "rank_desc", "rank_asc")


def country_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.country_rankings(_airport_counts(spark, data_dir))


def sort_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.sort_rankings(models.rank_countries(_airport_counts(spark, data_dir)))


def rank_bands_surfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 and bottom 10 runway surfaces (exact text) by number of runways."""
    (runways,) = _inputs(spark, data_dir, "runways")
    per_surface = aggregates.count_per_group(
        runways.where(F.col("surface").isNotNull()), ["surface"], "runway_count")
    return rank_bands(per_surface, "runway_count", 3, 10, "rank_category").select(
        "surface", "runway_count", "rank_category")


# ---------------------------------------------------------------- runways


def _ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    runways, airports, countries = _inputs(spark, data_dir, "runways", "airports", "countries")
    return models.ranked_runways(models.stage_runways(runways), models.stage_airports(airports),
                                 models.stage_countries(countries))


def ranked_runways(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranked(spark, data_dir)


def row_number_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranked(spark, data_dir).select(*models.BASE_RUNWAY_COLUMNS, "longest_rank")


def row_number_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ranked(spark, data_dir).select(*models.BASE_RUNWAY_COLUMNS, "shortest_rank")


def count_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked runways per iso_country, counted from per-ident runway counts."""
    runways, airports, countries = _inputs(spark, data_dir, "runways", "airports", "countries")
    return models.runway_counts_by_country(runways, airports, countries)


def having_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.having_min_count(count_per_group(spark, data_dir),
                                       "valid_runway_count", 2)


def semi_join_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    (countries,) = _inputs(spark, data_dir, "countries")
    return models.qualifying_runways(_ranked(spark, data_dir), countries, 2)


def filter_rank_one(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.first_ranked(_ranked(spark, data_dir), "longest_rank")


def literal_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's longest measured runway tagged 'longest' (no minimum count)."""
    runways, airports, countries = _inputs(spark, data_dir, "runways", "airports", "countries")
    picked = models.extremes_from_idents(runways, airports, countries, 1)
    return picked.where(F.col("runway_type") == "longest")


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's longest and shortest measured runway, stacked with duplicates.

    Two rows a country at most are stored, so both halves come from one ranking.
    """
    ranked = _ranked(spark, data_dir)
    ends = durable(ranked.where((F.col("longest_rank") == 1) | (F.col("shortest_rank") == 1)))
    return models.first_ranked(ends, "longest_rank").unionByName(
        models.first_ranked(ends, "shortest_rank"))


def runway_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    runways, airports, countries = _inputs(spark, data_dir, "runways", "airports", "countries")
    return models.runway_extremes(models.stage_runways(runways), models.stage_airports(airports),
                                  models.stage_countries(countries), 2)


def sort_after_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return runway_extremes(spark, data_dir)


def runway_extremes_any_count(spark: SparkSession, data_dir: str) -> DataFrame:
    runways, airports, countries = _inputs(spark, data_dir, "runways", "airports", "countries")
    return models.runway_extremes(models.stage_runways(runways), models.stage_airports(airports),
                                  models.stage_countries(countries), 1)


def group_extremes_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest and shortest runway per airport ident with two or more measured runways."""
    (runways,) = _inputs(spark, data_dir, "runways")
    picked = group_extremes(
        runways.select(F.col("id").alias("runway_id"), "airport_ident", "length_ft", "width_ft"),
        by=["airport_ident"], measure="length_ft", tiebreak=["runway_id"],
        payload=["runway_id", "length_ft", "width_ft"], min_rows=2)
    return picked.select("airport_ident", "runway_type", "runway_id", "length_ft", "width_ft")


def dropped_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each step of the runway extremes job.

    The join stages are counted from per-ident counts (measured runways per
    ident times airports per ident, or summed over located airports), which
    is what the row joins would produce, without materializing them.  The
    five counts come out of one union, so Spark runs them as one job.
    """
    runways, airports, countries = _inputs(spark, data_dir, "runways", "airports", "countries")
    measured = models.measured_runways(runways)
    per_ident = models.measured_counts_by_ident(runways)
    airports_per_ident = (airports.where(F.col("ident").isNotNull()).groupBy("ident")
                          .agg(F.count(F.lit(1)).alias("airports")))
    with_airport = per_ident.join(airports_per_ident,
                                  per_ident["airport_ident"] == airports_per_ident["ident"])
    per_country = models.runway_counts_by_country(runways, airports, countries)

    def total(df: DataFrame, value) -> DataFrame:
        return df.agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias("rows"))

    stages = [
        ("runways", runways.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))),
        ("measured", measured.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))),
        ("with_airport", total(with_airport, F.col("runways") * F.col("airports"))),
        ("with_country", total(per_country, F.col("valid_runway_count"))),
        ("qualifying", total(per_country.where(F.col("valid_runway_count") >= 2),
                             F.col("valid_runway_count"))),
    ]
    out = None
    for stage, counted in stages:
        row = counted.select(F.lit(stage).alias("stage"), F.col("rows"))
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------- checks


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    (airports,) = _inputs(spark, data_dir, "airports")
    return checks.not_null_violations(models.stage_airports(airports), "ident")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    (runways,) = _inputs(spark, data_dir, "runways")
    return checks.accepted_values_violations(runways, "surface", PLAIN_SURFACE_CODES)


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    (airports,) = _inputs(spark, data_dir, "airports")
    return checks.unique_key_violations(airports, ["ident"])


# ---------------------------------------------------------------- delivered feeds


def _feed_lines(spark: SparkSession, data_dir: str, feed: str | None = None) -> DataFrame:
    (lines,) = _inputs(spark, data_dir, "feed_lines")
    return lines if feed is None else lines.where(F.col("feed") == feed)


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The countries deliveries read into typed rows; malformed files load nothing."""
    return feeds.FeedLoad(_feed_lines(spark, data_dir, "countries")).table("countries")


def _ingest(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    load = feeds.FeedLoad(_feed_lines(spark, data_dir, feed))
    return catalog.publish_table(load.table(feed), feed)


def ingest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "countries")


def ingest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "airports")


def ingest_runways(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "runways")


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest deliveries that cannot load; their raw lines are quarantined in a table."""
    lines = _feed_lines(spark, data_dir)
    load = feeds.FeedLoad(lines)
    report = catalog.publish_table(load.rejected(), "rejected_deliveries")
    quarantined = lines.join(report.select("file_name", "received_at"),
                             ["file_name", "received_at"], "left_semi")
    catalog.publish_table(quarantined, "quarantined_feed_lines")
    return report


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.header_status(_feed_lines(spark, data_dir))


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The faulty records and fields of files that cannot load, for their senders to mend."""
    return feeds.FeedLoad(_feed_lines(spark, data_dir)).faults()


def airport_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each delivered airport, stored as a table that is replaced whole."""
    load = feeds.FeedLoad(_feed_lines(spark, data_dir, "airports"))
    return catalog.publish_table(history.airport_versions(load), "airport_history")


def ranking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country rankings of every past weekday run, from the deliveries it had."""
    load = feeds.FeedLoad(_feed_lines(spark, data_dir, "airports"))
    return history.rankings_by_run(load, tables.read_countries(spark, data_dir))


def trace_runway_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered lines that each country's longest and shortest runway rest on."""
    return delivery_audits.trace_extremes(feeds.FeedLoad(_feed_lines(spark, data_dir)))


def salvage_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the sound records of rejected files aside; what the results lack without them."""
    load = feeds.FeedLoad(_feed_lines(spark, data_dir))
    loaded = {feed: load.table(feed) for feed in refresh.INPUT_TABLES}
    salvaged = {feed: catalog.publish_table(load.salvaged_rows(feed), f"salvaged_{feed}")
                for feed in refresh.INPUT_TABLES}
    return delivery_audits.missing_from_results(loaded, salvaged)


def load_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads all three feeds into typed tables and reports files and rows per feed."""
    load = refresh.load_feeds(_feed_lines(spark, data_dir))
    return load.summary()


def feed_run_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    every = feeds.deliveries(_feed_lines(spark, data_dir))
    return every.select("file_name", "received_at", "feed",
                        next_weekday_run(F.col("received_at")).alias("run_at"))


# ---------------------------------------------------------------- catalog


def named_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    (countries,) = _inputs(spark, data_dir, "countries")
    catalog.publish_table(models.stage_countries(countries), "countries")
    return catalog.read_table(spark, "countries")


def view_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    _register_inputs(spark, data_dir)
    return views.publish(spark, "airport_counts")


def lasting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the five intermediate results as catalog views; their row counts."""
    _register_inputs(spark, data_dir)
    for name in views.VIEWS:
        views.publish(spark, name)
    return views.row_counts(spark)


def table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = catalog.publish_table(country_rankings(spark, data_dir), "country_rankings")
    return models.sort_rankings(stored)


def namespaced_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = catalog.publish_table(runway_extremes(spark, data_dir), "runway_extremes", "dev")
    return models.sort_extremes(stored)


# ---------------------------------------------------------------- refresh


def _register_inputs(spark: SparkSession, data_dir: str, namespace: str | None = None) -> None:
    refresh.register_inputs(
        spark, {name: tables.table_path(data_dir, name) for name in refresh.INPUT_TABLES},
        namespace)


def build_country_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    _register_inputs(spark, data_dir)
    built = refresh.build_country_rankings(spark)
    built.report.collect()
    return built.rows


def build_runway_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    _register_inputs(spark, data_dir)
    built = refresh.build_runway_extremes(spark)
    built.report.collect()
    return built.rows


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    _register_inputs(spark, data_dir)
    return refresh.build_marts(spark)


def check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten declared checks on the two results, stored first."""
    catalog.publish_table(country_rankings(spark, data_dir), "country_rankings")
    catalog.publish_table(runway_extremes(spark, data_dir), "runway_extremes")
    return refresh.check_stored(spark)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.full_refresh(spark, _feed_lines(spark, data_dir))


def refresh_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """A refresh stopped after its first result, then run again from the start."""
    lines = _feed_lines(spark, data_dir)
    refresh.full_refresh(spark, lines, steps=("load", "country_rankings"))
    return refresh.full_refresh(spark, lines)


def namespaced_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _feed_lines(spark, data_dir)
    for namespace in ("dev", "prod"):
        refresh.full_refresh(spark, lines, namespace)
    return refresh.table_row_counts(spark, ["dev", "prod"])


def _environment(data_dir: str) -> str:
    """A namespace of its own for the runs over one folder of deliveries."""
    return f"weekday_{zlib.crc32(data_dir.rstrip('/').encode()):08x}"


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works through the weekday runs that are not finished, each with its new deliveries."""
    return incremental.refresh(spark, _feed_lines(spark, data_dir), _environment(data_dir))


def undo_last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takes back the latest weekday run; rows of each stored table before and after."""
    lines, namespace = _feed_lines(spark, data_dir), _environment(data_dir) + "_undone"
    incremental.refresh(spark, lines, namespace)
    return incremental.take_back_last_run(spark, lines, namespace)


def checked_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    _register_inputs(spark, data_dir)
    return refresh.checked_promotion(spark)


# ---------------------------------------------------------------- audits


def unmatched_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join keys that match nothing, with the rows they carry and why."""
    runways, airports, countries = _inputs(spark, data_dir, "runways", "airports", "countries")
    return audits.unmatched_join_keys(runways, airports, countries)


def runway_link_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runways whose two references to an airport disagree, with the airport they name by id."""
    return audits.runway_link_conflicts(*_inputs(spark, data_dir, "runways", "airports"))


# ---------------------------------------------------------------- reports


def runway_surface_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, measured runways by normalized surface class, with the rows the
    accepted-values check rejects and each class's share of the country."""
    runways, airports, countries = _inputs(spark, data_dir, "runways", "airports", "countries")
    mix = reports.surface_mix(models.stage_runways(runways), models.stage_airports(airports),
                              models.stage_countries(countries), PLAIN_SURFACE_CODES)
    return mix.orderBy(F.col("country_code").asc_nulls_first(),
                       F.col("country_name").asc_nulls_first(),
                       F.desc("runway_count"), F.col("surface_class").asc_nulls_last())


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and due weekday run, the files dated for it and how many came late."""
    late = reports.delivery_latency(feeds.deliveries(_feed_lines(spark, data_dir)))
    return late.orderBy(F.col("run_at").asc_nulls_last(), "feed")


def airport_runway_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the runway extremes rest on few airports: airports with a measured runway."""
    return reports.runway_coverage(tables.read_runways(spark, data_dir),
                                   tables.read_airports(spark, data_dir),
                                   tables.read_countries(spark, data_dir))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls and distinct values of every column of the three input tables."""
    names = ("countries", "airports", "runways")
    countries, airports, runways = [reports.column_profile(table, name) for name, table in
                                    zip(names, _inputs(spark, data_dir, *names))]
    return countries.unionByName(airports).unionByName(runways)


def environment_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What counting repeated airport rows once (in dev) would change in prod's rankings."""
    airports, countries = _inputs(spark, data_dir, "airports", "countries")
    stored = [catalog.publish_table(models.country_rankings(models.airport_counts(rows, countries)),
                                    "country_rankings", namespace)
              for namespace, rows in (("prod", airports), ("dev", airports.dropDuplicates(["id"])))]
    return reports.ranking_changes(*stored)
