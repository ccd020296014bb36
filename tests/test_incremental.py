"""Incremental runs end where a full refresh ends, wherever they were stopped."""

import pytest
from pyspark.sql import functions as F

from aerotally.functions.schedule import next_weekday_run
from aerotally.plans import incremental, refresh
from aerotally.sources import catalog, feeds, tables
from tests.helpers import bag

STORED = refresh.INPUT_TABLES + refresh.RESULT_TABLES


def stored(spark, namespace):
    return {name: bag(catalog.read_table(spark, name, namespace).collect()) for name in STORED}


@pytest.fixture(scope="module")
def lines(spark, sf0001):
    """Delivered lines, with a made-up file that is re-sent sound and then faulty."""
    header = '"id","code","name","continent","wikipedia_link","keywords"'
    sent = [("2026-03-02 20:00:00", "901,Q1,One,EU,,"), ("2026-03-03 20:00:00", "902,Q2,Two,EU,,"),
            ("2026-03-04 20:00:00", "x,Q3,Three,EU,,")]
    rows = [("COUNTRIES_20260302_MADEUP.csv", "countries", at, number, line)
            for at, record in sent for number, line in enumerate([header, record], 1)]
    extra = spark.createDataFrame(rows, "file_name string, feed string, at string, line_no int, "
                                        "line string")
    delivered = tables.read_feed_lines(spark, sf0001)
    return delivered.unionByName(extra.withColumn("received_at", F.to_timestamp("at")).drop("at"))


@pytest.fixture(scope="module")
def expected(spark, lines):
    refresh.full_refresh(spark, lines, "incremental_whole")
    return stored(spark, "incremental_whole")


def test_runs_end_like_a_full_refresh(spark, lines, expected):
    report = bag(incremental.refresh(spark, lines, "incremental_once").collect())
    assert stored(spark, "incremental_once") == expected
    runs = lines.select("file_name", "received_at", "feed",
                        next_weekday_run(F.col("received_at")).alias("run_at")).distinct()
    counts = {(r["run_at"], r["feed"]): r["n"] for r in
              runs.groupBy("run_at", "feed").agg(F.count("*").alias("n")).collect()}
    found = incremental.finished_runs(
        catalog.read_table(spark, "finished_deliveries", "incremental_once")).collect()
    assert {(r["run_at"], r["feed"]): r["new_deliveries"] for r in found} == counts
    for row in sorted(found, key=lambda r: r["run_at"])[::9]:
        seen = lines.where((F.col("feed") == row["feed"])
                           & (next_weekday_run(F.col("received_at")) <= F.lit(row["run_at"])))
        assert feeds.FeedLoad(seen).table(row["feed"]).count() == row["table_rows"]
    assert bag(incremental.refresh(spark, lines, "incremental_once").collect()) == report
    assert stored(spark, "incremental_once") == expected


def test_only_new_deliveries_are_read(spark, lines, monkeypatch):
    early = lines.where("received_at < '2026-04-01'")
    incremental.refresh(spark, early, "incremental_days")
    read = []
    monkeypatch.setattr(incremental, "FeedLoad", lambda new: read.append(new) or feeds.FeedLoad(new))
    incremental.refresh(spark, lines, "incremental_days")
    done = next_weekday_run(F.max("received_at"))
    assert read[0].agg(F.min("received_at")).first()[0] > early.agg(done).first()[0]


class Stopped(Exception):
    pass


def test_a_run_may_stop_between_any_two_steps(spark, lines, expected, monkeypatch):
    """Each change of the catalog fails once; the tables stay whole and the next call goes on."""
    incremental.refresh(spark, lines.where("received_at < '2026-03-20'"), "incremental_stops")
    changes = {"left": 0}

    def failing(function):
        def run(*args, **kwargs):
            changes["left"] -= 1
            if changes["left"] < 0:
                raise Stopped
            return function(*args, **kwargs)
        return run

    for name in ("publish_stored_view", "point_table", "write_version"):
        monkeypatch.setattr(catalog, name, failing(getattr(catalog, name)))
    stops = 0
    while True:
        changes["left"] = 5 * stops + 1
        try:
            incremental.refresh(spark, lines, "incremental_stops")
            break
        except Stopped:
            stops += 1
            changes["left"] = 1000
            state = stored(spark, "incremental_stops")
            done = incremental.last_finished_run(spark, "incremental_stops")
            seen = lines.where(F.unix_micros(next_weekday_run(F.col("received_at"))) <= done)
            assert state["countries"] == bag(feeds.FeedLoad(seen.where("feed = 'countries'"))
                                             .table("countries").collect())
    assert stops > 2
    assert stored(spark, "incremental_stops") == expected


def test_the_last_run_is_taken_back_once(spark, lines, expected):
    incremental.refresh(spark, lines, "incremental_undone")
    last = lines.agg(next_weekday_run(F.max("received_at"))).first()[0]
    earlier = lines.where(next_weekday_run(F.col("received_at")) < F.lit(last))
    refresh.full_refresh(spark, earlier, "incremental_earlier")
    before = stored(spark, "incremental_earlier")
    report = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in
              incremental.take_back_last_run(spark, lines, "incremental_undone").collect()}
    assert report == {name: (len(expected[name]), len(before[name])) for name in STORED}
    incremental.take_back_last_run(spark, lines, "incremental_undone")
    assert stored(spark, "incremental_undone") == before
    incremental.refresh(spark, lines, "incremental_undone")
    assert stored(spark, "incremental_undone") == expected


def test_taking_back_the_only_run_leaves_empty_tables(spark, lines):
    first = lines.agg(next_weekday_run(F.min("received_at"))).first()[0]
    only = lines.where(next_weekday_run(F.col("received_at")) == F.lit(first))
    incremental.refresh(spark, only, "incremental_only")
    incremental.take_back_last_run(spark, only, "incremental_only")
    assert all(not rows for rows in stored(spark, "incremental_only").values())
