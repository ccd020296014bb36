"""Airport versions, past rankings, faulty records and comparisons on hand-worked tables."""

import datetime

import pytest

from aerotally import schemas
from aerotally.plans import history, reports
from aerotally.sources import feeds

NAMES = schemas.column_names(schemas.AIRPORT_COLUMNS)


def _day(day, hour=20):
    return datetime.datetime(2026, 3, day, hour)


def _record(**values):
    return ",".join(str(values.get(name, "")) for name in NAMES)


def _lines(spark, files):
    """Made-up deliveries: (file name, received_at, records), a header added to each."""
    rows = [(name, "airports", at, number, line) for name, at, records in files
            for number, line in enumerate([",".join(NAMES), *records], 1)]
    return spark.createDataFrame(rows, "file_name string, feed string, received_at timestamp, "
                                       "line_no int, line string")


@pytest.fixture(scope="module")
def load(spark):
    one = {"id": 1, "ident": "A1", "iso_country": "AA"}
    return feeds.FeedLoad(_lines(spark, [
        # Monday evening: two records of id 1 at once, the last of them counts
        ("a.csv", _day(2), [_record(**one, name="early"), _record(**one, name="old"),
                            _record(id=2, iso_country="AA"), _record(ident="no id")]),
        # Tuesday: unchanged, so no new version
        ("b.csv", _day(3), [_record(**one, name="old")]),
        # Thursday: a.csv again with another name for id 1; id 2 is missing and stays
        ("a.csv", _day(5), [_record(**one, name="new")]),
        # Friday: malformed, so it changes nothing but leaves b.csv without rows
        ("b.csv", _day(6), [_record(id="x", elevation_ft="1.5"), "1,2", _record(**one)]),
        # Saturday: a return to earlier values is a version
        ("c.csv", _day(7), [_record(**one, name="old")]),
    ]))


def test_airport_versions(load):
    got = {(r.id, r.name, r.valid_from, r.valid_to)
           for r in history.airport_versions(load).collect()}
    assert got == {(1, "old", _day(2), _day(5)), (1, "new", _day(5), _day(7)),
                   (1, "old", _day(7), None), (2, None, _day(2), None)}


def test_rankings_by_run(spark, load):
    countries = spark.createDataFrame([("AA", "Aland"), ("BB", "Beland"), (None, None)],
                                      "code string, name string")
    got = {(r.run_at.day, r.country_code, r.airport_count, r.rank_category)
           for r in history.rankings_by_run(load, countries).collect()}
    # runs of Tuesday to Friday and, for what came at the weekend, Monday
    assert got == {(day, "AA", count, "top_3")
                   for day, count in ((3, 2), (4, 3), (5, 3), (6, 2), (9, 2))}


def test_faults_name_record_and_field(load):
    got = {(r.file_name, r.line_no, r.problem, r.column_name, r.value)
           for r in load.faults().collect()}
    assert got == {("b.csv", 2, "bad_number", "id", "x"),
                   ("b.csv", 2, "bad_number", "elevation_ft", "1.5"),
                   ("b.csv", 3, "field_count", None, None)}


def test_header_is_judged_by_line_one(spark):
    lines = _lines(spark, [("good.csv", _day(2), ['"open quote']), ("none.csv", _day(2), ["1"])])
    status = feeds.header_status(lines.where("not (file_name = 'none.csv' and line_no = 1)"))
    assert {r.file_name: r.header_ok for r in status.collect()} == {"good.csv": True,
                                                                    "none.csv": False}


def test_column_profile(spark):
    schema = "a string, `b.c` float"
    rows = [("x", 0.0), ("x", -0.0), ("X", float("nan")), ("", float("nan")), (None, None)]
    got = reports.column_profile(spark.createDataFrame(rows, schema), "t").collect()
    assert {tuple(r) for r in got} == {("t", "a", 5, 1, 3), ("t", "b.c", 5, 1, 2)}
    empty = reports.column_profile(spark.createDataFrame([], schema), "t").collect()
    assert {tuple(r)[2:] for r in empty} == {(0, 0, 0)} and len(empty) == 2


def test_ranking_changes(spark):
    schema = "country_code string, country_name string, airport_count long, rank_category string"
    prod = [("A", None, 5, "top_3"), ("B", "b", 4, "top_3"), ("C", "c", 1, "bottom_10")]
    dev = [("A", None, 5, "top_3"), ("B", "b", 3, "top_3"), ("D", "d", 1, "bottom_10")]
    got = reports.ranking_changes(*[spark.createDataFrame(r, schema) for r in (prod, dev)])
    assert {tuple(r) for r in got.collect()} == {
        ("B", "b", "changed", 4, 3, "top_3", "top_3"),
        ("C", "c", "removed", 1, None, "bottom_10", None),
        ("D", "d", "added", None, 1, None, "bottom_10")}
