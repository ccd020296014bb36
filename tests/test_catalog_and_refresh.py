"""Tables are replaced whole, namespaces stay apart, refreshes are repeatable."""

import pytest
from pyspark.sql import functions as F

from aerotally.plans import refresh
from aerotally.sources import catalog, tables
from tests.helpers import bag


def test_publish_replaces_in_full(spark):
    catalog.publish_table(spark.range(5), "replaced_twice")
    catalog.publish_table(spark.range(3), "replaced_twice")
    assert catalog.read_table(spark, "replaced_twice").count() == 3


def test_failed_write_keeps_previous_table(spark):
    catalog.publish_table(spark.range(4), "kept_on_failure")
    failing = spark.range(10).select(F.assert_true(F.col("id") < 5).alias("ok"), "id")
    with pytest.raises(Exception):
        catalog.publish_table(failing, "kept_on_failure")
    assert catalog.read_table(spark, "kept_on_failure").count() == 4


def test_namespaces_stay_apart(spark):
    catalog.publish_table(spark.range(2), "shared_name", "prod_space")
    catalog.publish_table(spark.range(7), "shared_name", "dev_space")
    catalog.publish_table(spark.range(9), "shared_name", "dev_space")
    assert catalog.read_table(spark, "shared_name", "prod_space").count() == 2
    assert catalog.read_table(spark, "shared_name", "dev_space").count() == 9


def test_view_reads_current_rows(spark):
    view = catalog.publish_view(spark.range(3), "three_rows")
    assert view.count() == 3 and spark.table("three_rows").count() == 3


def test_full_refresh_is_repeatable_and_resumable(spark, sf0001):
    lines = tables.read_feed_lines(spark, sf0001)
    first = bag(refresh.full_refresh(spark, lines, "refresh_a").collect())
    counts = bag(refresh.table_row_counts(spark, ["refresh_a"]).collect())
    assert len(first) == 10
    again = bag(refresh.full_refresh(spark, lines, "refresh_a").collect())
    assert again == first
    assert bag(refresh.table_row_counts(spark, ["refresh_a"]).collect()) == counts
    # a run stopped after loading and one result, then rerun from the start
    refresh.full_refresh(spark, lines, "refresh_b", steps=("load", "country_rankings"))
    resumed = bag(refresh.full_refresh(spark, lines, "refresh_b").collect())
    assert resumed == first
    rows_b = bag(r[1:] for r in refresh.table_row_counts(spark, ["refresh_b"]).collect())
    assert rows_b == bag(r[1:] for r in counts)


def test_checked_promotion_only_publishes_passing_results(spark, sf0001):
    refresh.register_inputs(spark, {n: tables.table_path(sf0001, n)
                                    for n in refresh.INPUT_TABLES}, "promo")
    # a made-up earlier published version, which only a passing build may replace
    catalog.publish_table(spark.createDataFrame([("x", "y", 1, "top_3")],
                                                "country_code string, country_name string, "
                                                "airport_count bigint, rank_category string"),
                          "country_rankings", "promo")
    before = catalog.table_location(spark, "country_rankings", "promo")
    result = {r.table_name: (r.failed_checks, r.promoted)
              for r in refresh.checked_promotion(spark, "promo").collect()}
    after = catalog.table_location(spark, "country_rankings", "promo")
    failed, promoted = result["country_rankings"]
    assert promoted == (failed == 0)
    assert (after != before) == promoted


def test_managed_tables_are_overwritten_or_refused(spark):
    spark.range(3).write.saveAsTable("someone_elses_table")
    catalog.publish_table(spark.range(5), "someone_elses_table")
    assert spark.table("someone_elses_table").count() == 5
    with pytest.raises(ValueError):
        catalog.publish_table(spark.range(5).selectExpr("id", "'x' AS s"), "someone_elses_table")
    assert spark.table("someone_elses_table").count() == 5


def test_failed_replacement_keeps_a_managed_table(spark):
    import pytest

    spark.range(3).write.saveAsTable("managed_before")
    broken = spark.range(2).select(F.when(F.col("id") == 1, F.raise_error(F.lit("stop")).cast("long"))
                                   .otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        catalog.publish_table(broken, "managed_before")
    assert spark.table("managed_before").count() == 3
    assert catalog.publish_table(spark.range(5), "managed_before").count() == 5
