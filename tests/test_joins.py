"""The skew-safe join returns the plain join's rows on both of its paths."""

import pytest
from pyspark.sql import functions as F

from aerotally.operators.joins import keep_groups, skew_safe_join
from aerotally.plans import models
from tests.helpers import bag


def _tables(spark):
    # "HUB" carries most big rows and two small rows; nulls and unmatched keys on both sides
    big = ([(i, "HUB", i % 7) for i in range(60)]
           + [(100 + i, f"K{i % 5}", i) for i in range(20)]
           + [(200, None, 1), (201, "MISSING", 2), (202, "hub", 3)]
           + [(300, "K1", 9), (300, "K1", 9)])
    small = [("HUB", "hub one"), ("HUB", "hub two"), ("K0", "k zero"), ("K1", "k one"),
             ("K1", "k one again"), ("K3", "k three"), (None, "no code"), ("ALONE", "alone")]
    return (spark.createDataFrame(big, "runway_id long, airport_ident string, length_ft int"),
            spark.createDataFrame(small, "airport_code string, airport_name string"))


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_skew_safe_join_equals_plain_join(spark, max_broadcast_rows):
    big, small = _tables(spark)
    expected = big.join(small, big["airport_ident"] == small["airport_code"], "inner")
    got = skew_safe_join(big, small, "airport_ident", "airport_code", max_broadcast_rows,
                         ["runway_id"], partitions=4)
    assert got.columns == expected.columns
    assert bag(got.collect()) == bag(expected.collect())
    assert sum(1 for r in got.collect() if r.airport_ident == "HUB") == 120


def test_hub_key_is_spread_over_tasks(spark):
    big, small = _tables(spark)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = skew_safe_join(big, small, "airport_ident", "airport_code", 0, ["runway_id"],
                             partitions=4)
        tasks = {r.task for r in got.where(F.col("airport_ident") == "HUB")
                 .select(F.spark_partition_id().alias("task")).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert "_salt_big" not in got.columns and "_salt_small" not in got.columns
    assert len(tasks) > 1


def test_runway_airport_join_salted_path_matches(spark):
    big, small = _tables(spark)
    airports = small.withColumn("iso_country", small["airport_code"])
    expected = big.join(airports, big["airport_ident"] == airports["airport_code"], "inner")
    got = models._runways_to_airports(big, airports, max_broadcast_rows=0)
    assert bag(got.collect()) == bag(expected.select(*got.columns).collect())



def test_kept_groups_are_not_counted_when_their_number_is_bounded(spark, monkeypatch):
    rows = [("A", 1), ("A", 1), ("B", 2), (None, 3), (None, 4), ("", 5)]
    df = spark.createDataFrame(rows, "country string, n int")
    expected = bag(keep_groups(df, ["country"], 2).collect())
    assert expected == bag([("A", 1), ("A", 1), (None, 3), (None, 4)])

    def counted(self):
        raise AssertionError("the groups were computed only to count them")

    monkeypatch.setattr(type(df), "count", counted)
    for most_groups in (4, 10_000_000):
        assert bag(keep_groups(df, ["country"], 2, most_groups).collect()) == expected
    assert keep_groups(df.limit(0), ["country"], 2, 0).collect() == []
