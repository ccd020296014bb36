"""Surface mix and delivery latency on small hand-built tables."""

import datetime

from pyspark.sql import types as T

from aerotally.plans import reports


def _ts(text):
    return datetime.datetime.fromisoformat(text)


def test_delivery_latency_weekends_resends_and_bad_names(spark):
    schema = "file_name string, received_at timestamp, feed string"
    rows = [
        # Tuesday 2026-03-10: due Wednesday 02:00; on time, then re-sent two days later
        ("airports_20260310_a.csv", _ts("2026-03-10 19:00:00"), "airports"),
        ("airports_20260310_a.csv", _ts("2026-03-12 19:00:00"), "airports"),
        # same day, 90 minutes after its run
        ("airports_20260310_b.csv", _ts("2026-03-11 03:30:00"), "airports"),
        # exactly at the run is on time
        ("airports_20260310_c.csv", _ts("2026-03-11 02:00:00"), "airports"),
        # Friday 2026-03-13: due Monday 2026-03-16 02:00, Saturday arrival is on time
        ("runways_20260313_d.csv", _ts("2026-03-14 10:00:00"), "runways"),
        # Sunday 2026-03-15: also due Monday; Monday 05:00 is three hours late
        ("runways_20260315_e.csv", _ts("2026-03-16 05:00:00"), "runways"),
        # no valid date in the name: kept under a null run
        ("runways_2026031_f.csv", _ts("2026-03-16 05:00:00"), "runways"),
        ("runways_20260230_g.csv", _ts("2026-03-16 05:00:00"), "runways"),
    ]
    got = reports.delivery_latency(spark.createDataFrame(rows, schema)).collect()
    by_key = {(r.feed, r.run_at): r for r in got}
    assert set(by_key) == {("airports", _ts("2026-03-11 02:00:00")),
                           ("runways", _ts("2026-03-16 02:00:00")),
                           ("runways", None)}
    a = by_key[("airports", _ts("2026-03-11 02:00:00"))]
    assert (a.files, a.late_files, a.resent_files) == (3, 1, 1)
    assert a.max_hours_late == 1.5
    r = by_key[("runways", _ts("2026-03-16 02:00:00"))]
    assert (r.files, r.late_files, r.resent_files, r.max_hours_late) == (2, 1, 0, 3.0)
    n = by_key[("runways", None)]
    assert (n.files, n.late_files, n.resent_files, n.max_hours_late) == (2, 0, 0, None)


def test_surface_mix_folds_case_and_padding(spark):
    countries = spark.createDataFrame(
        [(1, "AA", "Alpha"), (2, "BB", "Beta")], "id long, code string, name string")
    airports = spark.createDataFrame(
        [(10, "X1", "One", "AA"), (11, "X2", "Two", "AA"), (12, "Y1", "Three", "BB"),
         (13, "Z1", "Nowhere", "ZZ")],
        "id long, ident string, name string, iso_country string")
    runway_schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("airport_ident", T.StringType()),
        T.StructField("length_ft", T.IntegerType()), T.StructField("width_ft", T.IntegerType()),
        T.StructField("surface", T.StringType())])
    runways = spark.createDataFrame([
        (1, "X1", 1000, 20, "ASP"),
        (2, "X1", 1200, 20, "asp "),
        (3, "X2", 900, None, "ASP"),
        (4, "X2", None, None, "GRASS"),   # unmeasured: not counted
        (5, "X2", 800, None, "   "),      # blank: no class, but a rejected spelling
        (6, "X2", 700, None, None),       # null surface: no class, not rejected
        (7, "Y1", 500, None, "Turf"),
        (8, "Z1", 500, None, "ASP"),      # airport with no country row
        (9, None, 500, None, "ASP"),      # no airport
    ], runway_schema)
    got = reports.surface_mix(runways, airports, countries,
                              ["ASP", "TURF"]).collect()
    rows = {(r.country_code, r.surface_class):
            (r.runway_count, r.rejected_count, r.spellings, round(r.share, 6)) for r in got}
    assert rows == {
        ("AA", "ASP"): (3, 1, 2, 0.6),
        ("AA", None): (2, 1, 1, 0.4),
        ("BB", "TURF"): (1, 1, 1, 1.0),
    }
