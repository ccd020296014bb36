"""The physical plans do what the design says: pruned scans, pushed filters,
one runway scan for the extremes, no Python UDFs and no Cartesian products."""

import contextlib
import io
import re

from aerotally import jobs
from aerotally.sources import feeds, tables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _no_slow_operators(plan: str) -> None:
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
        assert operator not in plan, operator


def test_runway_extremes_plan(spark, sf001):
    plan = plan_text(jobs.runway_extremes(spark, sf001))
    _no_slow_operators(plan)
    runway_scans = [m for m in re.findall(r"Location: InMemoryFileIndex \[[^\]]*\]", plan)
                    if "runways.parquet" in m]
    assert len(runway_scans) == 1
    assert "IsNotNull(length_ft)" in plan
    runway_schema = [line for line in plan.splitlines()
                     if line.strip().startswith("ReadSchema") and "length_ft" in line][0]
    assert "surface" not in runway_schema and "le_ident" not in runway_schema
    assert "BroadcastHashJoin" in plan


def test_airport_counts_broadcasts_countries_and_prunes(spark, sf001):
    plan = plan_text(jobs.airport_counts(spark, sf001))
    _no_slow_operators(plan)
    assert "BroadcastHashJoin" in plan
    airport_schema = [line for line in plan.splitlines()
                      if line.strip().startswith("ReadSchema") and "iso_country" in line][0]
    assert "keywords" not in airport_schema and "latitude_deg" not in airport_schema
    assert "partial_count" in plan


def test_feed_reader_plan(spark, sf001):
    records = feeds.records(tables.read_feed_lines(spark, sf001))
    _no_slow_operators(plan_text(records))


def test_delivered_lines_are_scanned_and_shuffled_once(spark, sf001):
    records = feeds.records(tables.read_feed_lines(spark, sf001))
    records.collect()
    plan = records._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1
    assert len([line for line in plan.splitlines() if "partial_collect_set" in line]) == 1


def test_country_rankings_plan(spark, sf001):
    _no_slow_operators(plan_text(jobs.country_rankings(spark, sf001)))
