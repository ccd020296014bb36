"""Catalog views in other sessions, and audits of links and deliveries."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from aerotally import jobs
from aerotally.plans import models, refresh, views
from aerotally.sources import catalog, feeds, tables
from tests.helpers import bag
from tests.test_direct_results import rows_of


def test_views_outlive_the_session_and_follow_their_tables(spark, sf0001, odd):
    for folder in (sf0001, odd):
        inputs = {name: tables.read_table(spark, folder, name) for name in refresh.INPUT_TABLES}
        for name, rows in inputs.items():
            catalog.publish_table(rows, name, "lasting")
        if folder == sf0001:
            for name in views.VIEWS:
                views.publish(spark, name, "lasting")
        expected = {"stage_countries": models.stage_countries(inputs["countries"]),
                    "stage_airports": models.stage_airports(inputs["airports"]),
                    "stage_runways": models.stage_runways(inputs["runways"]),
                    "airport_counts": models.airport_counts(inputs["airports"], inputs["countries"]),
                    "ranked_runways": models.ranked_runways(inputs["runways"], inputs["airports"],
                                                            inputs["countries"])}
        other = spark.newSession()
        for name, rows in expected.items():
            view = other.table(f"lasting.{name}")
            assert view.dtypes == rows.dtypes
            assert bag(view.collect()) == bag(rows.collect())
        counts = {r["view_name"]: r["row_count"] for r in views.row_counts(spark, "lasting").collect()}
        assert counts == {name: rows.count() for name, rows in expected.items()}


@pytest.mark.parametrize("table", ["sf0001", "odd"])
def test_runway_link_conflicts(spark, request, table):
    folder = request.getfixturevalue(table)
    airports = {a["id"]: a for a in rows_of(folder, "airports")}
    idents = {a["ident"] for a in airports.values()} - {None}
    expected = []
    for r in {r["id"]: r for r in rows_of(folder, "runways")}.values():
        named = airports.get(r["airport_ref"]) if r["airport_ref"] is not None else None
        if named and (named["ident"] is None or named["ident"] != r["airport_ident"]):
            problem = "other_airport" if r["airport_ident"] in idents else "lost"
            expected.append((r["id"], problem, r["airport_ident"], r["airport_ref"], named["ident"],
                             named["name"], named["iso_country"]))
    assert expected
    assert bag(jobs.runway_link_conflicts(spark, folder).collect()) == bag(expected)


def test_extremes_are_traced_to_their_lines(spark, sf001):
    load = feeds.FeedLoad(tables.read_feed_lines(spark, sf001))
    inputs = [load.table(feed) for feed in ("runways", "airports", "countries")]
    ranked = models.ranked_runways(*inputs).collect()
    size = Counter(r["iso_country"] for r in ranked)
    wanted = [(r, kind) for r in ranked if size[r["iso_country"]] > 1
              for kind in ("longest", "shortest") if r[f"{kind}_rank"] == 1]
    places = defaultdict(list)
    for feed, names in (("runways", ("id", "airport_ident", "length_ft", "width_ft")),
                        ("airports", ("ident", "name", "iso_country")), ("countries", ("code", "name"))):
        for r in load.delivered_rows(feed, latest_only=True).collect():
            places[feed, *[r[n] for n in names]].append(
                (feed, r["id"], r["file_name"], r["received_at"], r["record_line"]))
    expected = [(r["iso_country"], kind, r["length_ft"], *place) for r, kind in wanted for key in (
        ("runways", r["runway_id"], r["airport_ident"], r["length_ft"], r["width_ft"]),
        ("airports", r["airport_code"], r["airport_name"], r["iso_country"]),
        ("countries", r["country_code"], r["country_name"])) for place in places[key]]
    assert expected
    assert bag(jobs.trace_runway_extremes(spark, sf001).collect()) == bag(expected)


def test_salvaged_records_fill_the_results(spark, sf001):
    load = feeds.FeedLoad(tables.read_feed_lines(spark, sf001))
    totals = []
    for salvaged in (False, True):
        inputs = [load.table(f).unionByName(load.salvaged_rows(f)) if salvaged else load.table(f)
                  for f in ("runways", "airports", "countries")]
        airports = {(r[0], r[1]): r[2] for r in models.airport_counts(*inputs[1:]).collect()}
        runways = Counter((r["country_code"], r["country_name"]) for r in
                          models.ranked_runways(*inputs).collect())
        totals.append((Counter(airports), runways))
    (loaded, runways), (full, full_runways) = totals
    expected = [(*k, loaded[k], full[k], runways[k], full_runways[k])
                for k in set(full) | set(full_runways)
                if loaded[k] != full[k] or runways[k] != full_runways[k]]
    found = bag(jobs.salvage_rejected_files(spark, sf001).collect())
    assert expected and found == bag(expected)
    faulty = load.faults().select("file_name", "line_no").distinct().groupBy("file_name").count()
    files = load.checked.where("record_line > 1").groupBy("file_name", "feed", "received_at").count()
    sound = (load.status.where("latest and header_ok and not loads").select("file_name", "received_at")
             .join(files, ["file_name", "received_at"]).join(faulty.withColumnRenamed("count", "bad"),
                                                             "file_name")
             .groupBy("feed").agg(F.sum(F.col("count") - F.col("bad")).alias("n")))
    for row in sound.collect():
        assert spark.table(f"salvaged_{row['feed']}").count() == row["n"]
