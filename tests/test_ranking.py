"""Row numbering and extremes stay exact when one group holds most rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from aerotally import jobs, schemas
from aerotally.operators.ranking import group_extremes
from aerotally.plans import models
from aerotally.sources import tables
from tests.helpers import bag


def both_windows(base):
    """Ranks by plain windows over whole countries; copies ordered alike in both."""
    ties = [F.col(c).asc_nulls_first() for c in models.RUNWAY_TIEBREAK]
    country = Window.partitionBy("iso_country")
    return (base.withColumn("longest_rank", F.row_number().over(
                country.orderBy(F.desc("length_ft"), *ties)))
            .withColumn("shortest_rank", F.row_number().over(
                country.orderBy("length_ft", *ties, "longest_rank"))))


def test_numbers_equal_plain_windows(spark, odd):
    inputs = [f(spark, odd) for f in (tables.read_runways, tables.read_airports,
                                      tables.read_countries)]
    ranked = models.ranked_runways(*inputs)
    assert bag(ranked.collect()) == bag(both_windows(models.runway_base(*inputs)).collect())


def test_copies_ties_and_odd_ids_are_numbered(spark):
    """Made-up runways: one row with 70000 copies, ids that are null or far apart, ties."""
    rows = [(i, "A", "A", "a", 900 + i % 3, None, "X", "X", "x") for i in range(-5, 200_000, 9_973)]
    rows += [(None, "A", "A", "a", 900, 7, "X", "X", "x"), (7, "B", "B", None, 5, 1, "Y", "Y", None)]
    base = spark.createDataFrame(rows, spark.createDataFrame([], schemas.RANKED_RUNWAYS)
                                 .select(*models.BASE_RUNWAY_COLUMNS).schema)
    copied = base.where("runway_id = 9968").crossJoin(spark.range(70_000)).drop("id")
    base = base.unionByName(copied)
    assert bag(models.number_runways(base).collect()) == bag(both_windows(base).collect())


def test_both_ends_come_from_one_ranking(spark, odd):
    ranked = jobs.ranked_runways(spark, odd)
    expected = ranked.where("longest_rank = 1").collect() + ranked.where("shortest_rank = 1").collect()
    ends = jobs.union_all(spark, odd)
    assert bag(ends.collect()) == bag(expected)
    assert ends.columns == ranked.columns
    plan = ends._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Exchange" not in plan


def test_rows_are_moved_without_the_codes_they_were_joined_on(spark, odd):
    plan = jobs.ranked_runways(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    moved = [line for line in plan.splitlines() if "Window [" in line or "Aggregate [" in line]
    assert moved and not any("airport_code" in line or "country_code" in line for line in moved)


def test_group_extremes_equals_window_form(spark, odd):
    runways = tables.read_runways(spark, odd).select(
        F.col("id").alias("runway_id"), "airport_ident", "length_ft", "width_ft")
    got = group_extremes(runways, ["airport_ident"], "length_ft", ["runway_id", "width_ft"],
                         ["runway_id", "length_ft", "width_ft"], min_rows=2)
    measured = runways.where(F.col("length_ft").isNotNull())
    w = Window.partitionBy("airport_ident")
    ties = [F.col("runway_id").asc(), F.col("width_ft").asc_nulls_first()]
    ranked = (measured
              .withColumn("hi", F.row_number().over(w.orderBy(F.col("length_ft").desc(), *ties)))
              .withColumn("lo", F.row_number().over(w.orderBy(F.col("length_ft").asc(), *ties)))
              .withColumn("n", F.count(F.lit(1)).over(w))
              .where(F.col("n") >= 2))
    cols = ["airport_ident", "runway_type", "runway_id", "length_ft", "width_ft"]
    expected = (ranked.where("hi = 1").withColumn("runway_type", F.lit("longest")).select(*cols)
                .unionByName(ranked.where("lo = 1").withColumn("runway_type", F.lit("shortest"))
                             .select(*cols)))
    assert bag(got.select(*cols).collect()) == bag(expected.collect())


def test_repartitioning_changes_nothing(spark, sf001):
    args = [f(spark, sf001) for f in (tables.read_runways, tables.read_airports,
                                      tables.read_countries)]
    plain = models.runway_extremes(*args).collect()
    shuffled = models.runway_extremes(*[a.repartition(13) for a in args]).collect()
    assert [tuple(r) for r in plain] == [tuple(r) for r in shuffled] or \
        bag(plain) == bag(shuffled)
