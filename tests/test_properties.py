"""Randomized checks of the rank and extreme operators against direct Python."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from aerotally.operators.ranking import group_extremes, rank_bands
from aerotally.plans import models
from pyspark.sql import functions as F

SETTINGS = settings(max_examples=10, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def direct_bands(counts, top, bottom):
    out = {}
    for key, n in counts:
        above = sum(1 for _, m in counts if m > n) + 1
        below = sum(1 for _, m in counts if m < n) + 1
        if above <= top:
            out[key] = "top_%d" % top
        elif below <= bottom:
            out[key] = "bottom_%d" % bottom
    return out


@SETTINGS
@given(counts=st.lists(st.integers(0, 6), max_size=30), top=st.integers(1, 4),
       bottom=st.integers(1, 12))
def test_rank_bands_match_direct(spark, counts, top, bottom):
    rows = [(f"k{i}", n) for i, n in enumerate(counts)]
    df = spark.createDataFrame(rows, "key string, n bigint")
    got = {r.key: r.rank_category for r in rank_bands(df, "n", top, bottom).collect()}
    assert got == direct_bands(rows, top, bottom)


GROUPS = st.sampled_from(["hot", "hot", "hot", "a", "b", None])
ROWS = st.lists(st.tuples(GROUPS, st.one_of(st.none(), st.integers(-3, 3)),
                          st.integers(1, 40), st.one_of(st.none(), st.integers(0, 2))),
                max_size=60)


def direct_extremes(rows, min_rows):
    out = set()
    groups = {}
    for g, length, rid, width in rows:
        if length is not None:
            groups.setdefault(g, []).append((length, rid, width))
    for g, members in groups.items():
        if len(members) < min_rows:
            continue
        key = (lambda m: (m[1], -1 if m[2] is None else m[2]))
        hi = min(members, key=lambda m: (-m[0],) + key(m))
        lo = min(members, key=lambda m: (m[0],) + key(m))
        out.add((g, "longest", hi[1], hi[0], hi[2]))
        out.add((g, "shortest", lo[1], lo[0], lo[2]))
    return out


@SETTINGS
@given(rows=ROWS, min_rows=st.integers(1, 3))
def test_group_extremes_match_direct(spark, rows, min_rows):
    df = spark.createDataFrame(rows, "g string, length int, rid int, width int")
    got = group_extremes(df, ["g"], "length", ["rid", "width"], ["rid", "length", "width"],
                         min_rows)
    assert {tuple(r) for r in got.select("g", "runway_type", "rid", "length", "width")
            .collect()} == direct_extremes(rows, min_rows)


@SETTINGS
@given(rows=ROWS)
def test_runway_numbers_are_dense_and_ordered(spark, rows):
    measured = [r for r in rows if r[0] is not None and r[1] is not None]
    base = spark.createDataFrame(measured, "iso_country string, length_ft int, runway_id long, "
                                           "width_ft int")
    for name in set(models.BASE_RUNWAY_COLUMNS) - set(base.columns):
        base = base.withColumn(name, F.lit("same"))
    by_country = {}
    for row in models.number_runways(base).collect():
        by_country.setdefault(row.iso_country, []).append(row)
    assert sum(map(len, by_country.values())) == len(measured)
    for members in by_country.values():
        for rank, sign in (("longest_rank", -1), ("shortest_rank", 1)):
            members.sort(key=lambda r: r[rank])
            assert [r[rank] for r in members] == list(range(1, len(members) + 1))
            keys = [(sign * r.length_ft, r.runway_id, r.width_ft is not None, r.width_ft or 0)
                    for r in members]
            assert keys == sorted(keys)


IDENTS = st.sampled_from(["A", "A", "B", "C", "c", "A ", None])
CODES = st.sampled_from(["X", "Y", "Z", "x", None])


@SETTINGS
@given(runways=st.lists(st.tuples(IDENTS, st.one_of(st.none(), st.integers(0, 3)),
                                  st.integers(1, 9), st.one_of(st.none(), st.integers(1, 2))),
                        max_size=40),
       airports=st.lists(st.tuples(IDENTS, st.sampled_from(["n1", "n2", None]), CODES),
                         max_size=8),
       countries=st.lists(st.tuples(CODES, st.sampled_from(["Land", "Isle", None])), max_size=5),
       min_runways=st.integers(1, 3))
def test_extremes_from_idents_equal_row_join(spark, runways, airports, countries, min_runways):
    from aerotally import schemas
    from aerotally.plans import models

    # small made-up tables with repeated, near-miss and null keys
    r = spark.createDataFrame([(rid, None, ident, length, width) + (None,) * 15
                               for ident, length, rid, width in runways], schemas.RUNWAYS)
    a = spark.createDataFrame([(i, ident, None, name, None, None, None, None, code) + (None,) * 9
                               for i, (ident, name, code) in enumerate(airports)], schemas.AIRPORTS)
    c = spark.createDataFrame([(i, code, name, None, None, None)
                               for i, (code, name) in enumerate(countries)], schemas.COUNTRIES)
    by_rows = models.extremes_by_country(models.runway_base(r, a, c), min_runways)
    by_idents = models.extremes_from_idents(r, a, c, min_runways)
    assert sorted(map(repr, by_rows.collect())) == sorted(map(repr, by_idents.collect()))
