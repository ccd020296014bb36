"""Hand-sized cases with known answers for the two results and the checks."""

from pyspark.sql import functions as F

from aerotally.operators import checks
from aerotally.operators.ranking import rank_bands
from aerotally.plans import models, quality
from aerotally import schemas

# Made-up countries, airports and runways sized for hand-checking.
COUNTRIES = [("AA", "Alba"), ("BB", "Brava"), ("CC", "Corvo"), ("DD", "Duna"),
             ("EE", "Esker"), ("NA", "Namibia")]
AIRPORTS = [(1, "A1", "Alba North", "AA"), (2, "A2", "Alba South", "AA"), (3, "A3", "Alba Pad", "AA"),
            (4, "B1", "Brava Field", "BB"), (5, "C1", "Corvo East", "CC"),
            (6, "C2", "Corvo West", "CC"), (7, None, "Duna Strip", "DD"),
            (8, "N1", "Desert Main", "NA"), (9, "X1", "Orphan", "XX"), (10, "Z1", "Stateless", None)]
RUNWAYS = [(1, 1, "A1", 9000, 150, 0), (2, 1, "A1", 4000, 75, 0), (3, 2, "A2", 0, None, 1),
           (4, 4, "B1", 5000, 100, 0), (5, 4, "B1", None, 60, 0), (6, 5, "C1", 3000, 50, 0),
           (7, 6, "C2", 3000, 80, 0), (8, 8, "N1", 7000, None, 0), (9, 1, "N1", 2000, 40, 0),
           (10, 9, "X1", 12000, 200, 0), (11, 99, "Q9", 15000, 200, 0)]


def _tables(spark):
    countries = spark.createDataFrame(
        [(i, c, n, None, None, None) for i, (c, n) in enumerate(COUNTRIES)], schemas.COUNTRIES)
    airports = spark.createDataFrame(
        [(i, ident, None, name, None, None, None, None, iso) + (None,) * 9
         for i, ident, name, iso in AIRPORTS], schemas.AIRPORTS)
    runways = spark.createDataFrame(
        [(i, ref, ident, length, width, None, None, closed) + (None,) * 12
         for i, ref, ident, length, width, closed in RUNWAYS], schemas.RUNWAYS)
    return countries, airports, runways


def test_country_rankings_golden(spark):
    countries, airports, _ = _tables(spark)
    rows = models.country_rankings(models.airport_counts(airports, countries)).collect()
    assert [tuple(r) for r in rows] == [
        ("DD", "Duna", 0, "bottom_10"),
        ("AA", "Alba", 3, "top_3"),
        ("CC", "Corvo", 2, "top_3"),
        ("BB", "Brava", 1, "top_3"),
        ("NA", "Namibia", 1, "top_3"),
    ]


def test_runway_extremes_golden(spark):
    countries, airports, runways = _tables(spark)
    rows = models.runway_extremes(runways, airports, countries).collect()
    assert [tuple(r) for r in rows] == [
        ("Alba", "Alba North", 9000, 150, "longest"),
        ("Alba", "Alba South", 0, None, "shortest"),
        ("Corvo", "Corvo East", 3000, 50, "longest"),
        ("Corvo", "Corvo East", 3000, 50, "shortest"),
        ("Namibia", "Desert Main", 7000, None, "longest"),
        ("Namibia", "Desert Main", 2000, 40, "shortest"),
    ]


def test_runway_extremes_any_count_keeps_single_runway_countries(spark):
    countries, airports, runways = _tables(spark)
    rows = models.runway_extremes(runways, airports, countries, 1).collect()
    brava = [tuple(r) for r in rows if r.country_name == "Brava"]
    assert brava == [("Brava", "Brava Field", 5000, 100, "longest"),
                     ("Brava", "Brava Field", 5000, 100, "shortest")]


def test_repeated_ident_lifts_country_over_minimum(spark):
    countries, airports, runways = _tables(spark)
    # a second airport row carrying Brava's ident doubles its one measured runway
    extra = spark.createDataFrame([(11, "B1", None, "Brava Annex", None, None, None, None, "BB")
                                   + (None,) * 9], schemas.AIRPORTS)
    rows = models.runway_extremes(runways, airports.unionByName(extra), countries).collect()
    assert sorted(r.runway_type for r in rows if r.country_name == "Brava") == ["longest", "shortest"]


def test_shared_country_name_fails_uniqueness(spark):
    countries, airports, runways = _tables(spark)
    renamed = countries.withColumn("name", F.when(F.col("code") == "CC", "Alba").otherwise(F.col("name")))
    extremes = models.runway_extremes(runways, airports, renamed)
    assert extremes.where(F.col("country_name") == "Alba").count() == 4
    report = {r.check_name: r.failures
              for r in quality.result_report("runway_extremes", extremes).collect()}
    assert report["unique_country_name_runway_type"] == 2


def _band_sizes(spark, counts):
    df = spark.createDataFrame([(f"k{i}", c) for i, c in enumerate(counts)], "key string, n bigint")
    rows = rank_bands(df, "n", 3, 10).collect()
    return (sum(r.rank_category == "top_3" for r in rows),
            sum(r.rank_category == "bottom_10" for r in rows), len(counts) - len(rows))


def test_rank_bands_ties(spark):
    assert _band_sizes(spark, list(range(1, 21))) == (3, 10, 7)
    assert _band_sizes(spark, [1] * 12 + [2, 3, 4, 5, 6]) == (3, 12, 2)
    assert _band_sizes(spark, [1, 2, 3, 4, 5]) == (3, 2, 0)
    assert _band_sizes(spark, [7] * 15) == (15, 0, 0)


def test_rank_bands_empty(spark):
    df = spark.createDataFrame([], "key string, n bigint")
    assert rank_bands(df, "n").count() == 0


# A deliberately broken extremes table, made up to make every check fail.
BROKEN = [("Alba", "One", 100, None, "longest"), ("Alba", "Two", 200, 10, "longest"),
          ("Brava", None, None, 10, "widest"), ("Corvo", "Three", 300, 10, "widest"),
          (None, "Four", 400, 10, None), (None, "Five", 500, 10, None)]


def test_checks_on_broken_table(spark):
    df = spark.createDataFrame(BROKEN, schemas.RUNWAY_EXTREMES)
    assert checks.not_null_violations(df, "country_name").count() == 2
    assert checks.not_null_violations(df, "airport_name").count() == 1
    assert checks.not_null_violations(df, "length_ft").count() == 1
    assert checks.not_null_violations(df, "runway_type").count() == 2
    bad = checks.accepted_values_violations(df, "runway_type", ["longest", "shortest"]).collect()
    assert [(r.value, r.n) for r in bad] == [("widest", 2)]
    repeated = checks.unique_key_violations(df, ["country_name", "runway_type"]).collect()
    assert sorted((r.country_name or "", r.runway_type or "") for r in repeated) == \
        [("", ""), ("Alba", "longest")]
    report = {r.check_name: (r.failures, r.passed)
              for r in quality.result_report("runway_extremes", df).collect()}
    assert report == {
        "not_null_country_name": (2, False), "not_null_airport_name": (1, False),
        "not_null_length_ft": (1, False), "not_null_runway_type": (2, False),
        "accepted_values_runway_type": (1, False), "unique_country_name_runway_type": (2, False),
    }


def test_checks_pass_on_clean_table(spark):
    countries, airports, runways = _tables(spark)
    report = quality.declared_report(
        models.country_rankings(models.airport_counts(airports, countries)),
        models.runway_extremes(runways, airports, countries)).collect()
    assert len(report) == 10 and all(r.passed for r in report)
