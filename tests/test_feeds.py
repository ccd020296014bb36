"""The distributed CSV reader against a direct single-machine reading."""

import datetime

import pytest
from pyspark.sql import functions as F

from aerotally import schemas
from aerotally.functions.schedule import next_weekday_run
from aerotally.sources import feeds, tables
from tests import csv_brute_force as brute
from tests.helpers import bag

UTC = datetime.timezone.utc


def _compare(spark, lines_df, block_lines):
    rows = [tuple(r) for r in lines_df.select("file_name", "feed", "received_at", "line_no",
                                               "line").collect()]
    expected = brute.read_deliveries(rows)
    load = feeds.FeedLoad(lines_df, block_lines)
    status = {(r.file_name, r.received_at): (r.header_ok, r.bad_records)
              for r in load.status.collect()}
    assert status == {k: (v["header_ok"], v["bad_records"]) for k, v in expected.items()}
    for feed in schemas.FEED_COLUMNS:
        assert bag(load.table(feed).collect()) == bag(brute.latest_loaded(expected, feed))


@pytest.mark.parametrize("block_lines", [feeds.BLOCK_LINES, 2, 7])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feed_tables_match_direct_reading(spark, request, folder, block_lines):
    data_dir = request.getfixturevalue(folder)
    _compare(spark, tables.read_feed_lines(spark, data_dir), block_lines)


HEADER = ",".join(schemas.column_names(schemas.COUNTRY_COLUMNS))
T1 = datetime.datetime(2026, 3, 2, 21, 0, tzinfo=UTC)
T2 = datetime.datetime(2026, 3, 9, 21, 0, tzinfo=UTC)


def _delivery(name, received, lines, feed="countries"):
    return [(name, feed, received, i + 1, line) for i, line in enumerate(lines)]


# Invented country deliveries covering quoting, line ends and bad values.
EDGE_CASES = (
    _delivery("good_a.csv", T1, [
        "﻿" + HEADER + "\r",
        '1,"NA","Namibia","AF",,\r',
        '2,"AB","Say ""hi"", ok","EU","https://x.example/","a, b"\r',
        '3,"CD","Two',
        'lines","AS",,',
        "",
        '-4,"EF","Multi',
        "",
        'blank inside","OC",," "',
        "",
    ])
    + _delivery("quoted_header.csv", T1, [
        ",".join(f'"{c}"' for c in schemas.column_names(schemas.COUNTRY_COLUMNS)),
        '5,"GH","Null word","AN",null,',
    ])
    + _delivery("swapped.csv", T1, ["id,name,code,continent,wikipedia_link,keywords",
                                    '6,"Alpha","IJ","EU",,'])
    + _delivery("bad_number.csv", T1, [HEADER, '7,"KL","Ok","EU",,', '12.0,"MN","Bad","EU",,'])
    + _delivery("quoted_number.csv", T1, [HEADER, '"8","OP","Quoted","EU",,'])
    + _delivery("short.csv", T1, [HEADER, '9,"QR","Short","EU"'])
    + _delivery("too_big.csv", T1, [HEADER, '99999999999999999999,"ST","Big","EU",,'])
    + _delivery("resent.csv", T1, [HEADER, '10,"UV","First","EU",,'])
    + _delivery("resent.csv", T2, [HEADER, '11,"WX","Second","EU",,'])
    + _delivery("resent_bad.csv", T1, [HEADER, '12,"YZ","Was fine","EU",,'])
    + _delivery("resent_bad.csv", T2, [HEADER, 'oops,"YZ","Now bad","EU",,'])
    + _delivery("twice.csv", T1, [HEADER, '13,"TW","Twice","EU",,']) * 2
    + _delivery("only_header.csv", T1, [HEADER])
    + _delivery("space_number.csv", T1, [HEADER, ' 340,"SP","Space","EU",,'])
)


@pytest.mark.parametrize("block_lines", [feeds.BLOCK_LINES, 1, 2, 3])
def test_edge_cases_match_direct_reading(spark, block_lines):
    df = spark.createDataFrame(EDGE_CASES, "file_name string, feed string, received_at timestamp, "
                                           "line_no int, line string")
    _compare(spark, df, block_lines)


def test_edge_case_rows(spark):
    df = spark.createDataFrame(EDGE_CASES, schemas.FEED_LINES.simpleString()
                               .replace("struct<", "").replace(">", "").replace(":", " "))
    df = df.select("file_name", "feed", "received_at", "line_no", "line")
    load = feeds.FeedLoad(df, 2)
    rows = {r.id: r for r in load.table("countries").collect()}
    assert sorted(rows) == [-4, 1, 2, 3, 5, 11, 13]
    assert rows[1].code == "NA" and rows[1].wikipedia_link is None and rows[1].keywords is None
    assert rows[2].name == 'Say "hi", ok' and rows[2].keywords == "a, b"
    assert rows[3].name == "Two\nlines"
    assert rows[-4].name == "Multi\n\nblank inside" and rows[-4].keywords == " "
    assert rows[5].wikipedia_link == "null"
    rejected = {r.file_name: (r.bad_header, r.bad_records) for r in load.rejected().collect()}
    assert rejected == {
        "swapped.csv": (True, 0), "bad_number.csv": (False, 1), "quoted_number.csv": (False, 1),
        "short.csv": (False, 1), "too_big.csv": (False, 1), "resent_bad.csv": (False, 1),
        "space_number.csv": (False, 1),
    }


@pytest.mark.parametrize("received, expected", [
    (datetime.datetime(2026, 3, 2, 1, 59, 59), datetime.datetime(2026, 3, 2, 2, 0)),   # Monday early
    (datetime.datetime(2026, 3, 2, 2, 0, 0), datetime.datetime(2026, 3, 2, 2, 0)),     # exactly at run
    (datetime.datetime(2026, 3, 2, 2, 0, 0, 1), datetime.datetime(2026, 3, 3, 2, 0)),  # just after
    (datetime.datetime(2026, 3, 6, 3, 0), datetime.datetime(2026, 3, 9, 2, 0)),        # Friday late
    (datetime.datetime(2026, 3, 7, 12, 0), datetime.datetime(2026, 3, 9, 2, 0)),       # Saturday
    (datetime.datetime(2026, 3, 8, 23, 0), datetime.datetime(2026, 3, 9, 2, 0)),       # Sunday
])
def test_next_weekday_run(spark, received, expected):
    df = spark.createDataFrame([(received.replace(tzinfo=UTC),)], "ts timestamp")
    assert df.select(next_weekday_run(F.col("ts"))).first()[0] == expected


def test_an_early_stray_quote_rejects_a_long_file_without_gathering_it(spark):
    """Made-up deliveries of 30000 lines: one unended quote, or two far apart."""
    def delivery(name, faulty):
        line = F.when(F.col("id") == 0, "id,code,name,continent,wikipedia_link,keywords").when(
            F.col("id").isin(faulty), F.concat("id", F.lit(',"Q,Name,EU,,'))).otherwise(
            F.concat("id", F.lit(',"Q","Name","EU",,')))
        return spark.range(30_000).select(
            F.lit(name).alias("file_name"), F.lit("countries").alias("feed"),
            F.timestamp_seconds(F.lit(0)).alias("received_at"),
            (F.col("id") + 1).cast("int").alias("line_no"), line.alias("line"))

    lines = (delivery("sound.csv", []).unionByName(delivery("unended.csv", [3]))
             .unionByName(delivery("two.csv", [3, 29_000])))
    text = feeds.records(lines, 500).agg(F.max(F.length("text"))).first()[0]
    assert text < 100
    load = feeds.FeedLoad(lines, 500)
    assert {r["file_name"]: (r["bad_header"], r["bad_records"] > 0) for r in
            load.rejected().collect()} == {"unended.csv": (False, True), "two.csv": (False, True)}
    assert load.table("countries").count() == 29_999
