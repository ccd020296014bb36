"""The rankings and runway results against a direct calculation in Python."""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from aerotally import jobs
from tests.helpers import bag


def rows_of(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def located(folder):
    """Airport and country, for each pair that matches."""
    countries = defaultdict(list)
    for country in rows_of(folder, "countries"):
        countries[country["code"]].append(country)
    return [(a, c) for a in rows_of(folder, "airports") if a["iso_country"] is not None
            for c in countries[a["iso_country"]]]


@pytest.fixture(scope="module")
def measured(folder, located):
    """Per country code its measured runways: length, and what the results show."""
    at = defaultdict(list)
    for airport, country in located:
        at[airport["ident"]].append((airport, country))
    out = defaultdict(list)
    for r in rows_of(folder, "runways"):
        if r["length_ft"] is not None and r["airport_ident"] is not None:
            for airport, country in at[r["airport_ident"]]:
                tie = [(v is not None, v or 0 if k in (0, 4) else v or "") for k, v in enumerate(
                    (r["id"], r["airport_ident"], airport["name"], country["name"], r["width_ft"]))]
                out[airport["iso_country"]].append((r["length_ft"], tie, (
                    country["name"], airport["name"], r["length_ft"], r["width_ft"])))
    return out


def test_country_counts_and_ranks(spark, folder, located):
    counts = Counter({(c["code"], c["name"]): 0 for _, c in located})
    counts.update((c["code"], c["name"]) for a, c in located if a["ident"] is not None)
    more = {k: 1 + sum(v > n for v in counts.values()) for k, n in counts.items()}
    fewer = {k: 1 + sum(v < n for v in counts.values()) for k, n in counts.items()}
    label = {k: "top_3" if more[k] <= 3 else "bottom_10" if fewer[k] <= 10 else None for k in counts}
    plain = [(*k, n) for k, n in counts.items()]
    assert bag(jobs.airport_counts(spark, folder).collect()) == bag(plain)
    assert bag(jobs.count_non_null(spark, folder).collect()) == bag(plain)
    assert bag(jobs.rank_desc(spark, folder).collect()) == bag([(*k, counts[k], more[k]) for k in counts])
    assert bag(jobs.rank_asc(spark, folder).collect()) == bag([(*k, counts[k], fewer[k]) for k in counts])
    assert bag(jobs.case_label(spark, folder).collect()) == bag([(*k, counts[k], label[k]) for k in counts])
    banded = [(*k, counts[k], label[k]) for k in counts if label[k]]
    assert bag(jobs.filter_either_rank(spark, folder).collect()) == bag(
        [(*k, counts[k], more[k], fewer[k]) for k in counts if label[k]])
    for job in (jobs.country_rankings, jobs.sort_mixed):
        found = [tuple(r) for r in job(spark, folder).collect()]
        assert bag(found) == bag(banded)
        keys = [(r[3], -r[2], r[0]) for r in found]
        assert keys == sorted(keys)


def test_runway_numbers(spark, folder, measured):
    found = defaultdict(list)
    for r in jobs.ranked_runways(spark, folder).collect():
        found[r["iso_country"]].append(r)
    assert {k: len(v) for k, v in found.items()} == {k: len(v) for k, v in measured.items()}
    for country, own in measured.items():
        for rank, order in (("longest_rank", -1), ("shortest_rank", 1)):
            expected = [m[2] for m in sorted(own, key=lambda m: (order * m[0], m[1]))]
            ranked = sorted(found[country], key=lambda r: r[rank])
            assert [r[rank] for r in ranked] == list(range(1, len(own) + 1))
            assert [(r["country_name"], r["airport_name"], r["length_ft"], r["width_ft"])
                    for r in ranked] == expected
    sizes = {k: len(v) for k, v in measured.items()}
    assert dict(map(tuple, jobs.count_per_group(spark, folder).collect())) == sizes
    many = {k: n for k, n in sizes.items() if n >= 2}
    assert dict(map(tuple, jobs.having_min_count(spark, folder).collect())) == many
    assert jobs.semi_join_groups(spark, folder).count() == sum(many.values())
    assert jobs.filter_rank_one(spark, folder).count() == len(sizes)
    assert jobs.union_all(spark, folder).count() == 2 * len(sizes)


def test_runway_extremes(spark, folder, measured):
    def extremes(least, kinds=("longest", "shortest")):
        return [(*min(own, key=lambda m: ((-m[0] if kind == "longest" else m[0]), m[1]))[2], kind)
                for own in measured.values() if len(own) >= least for kind in kinds]

    for job, least in ((jobs.runway_extremes, 2), (jobs.sort_after_union, 2),
                       (jobs.runway_extremes_any_count, 1)):
        found = [tuple(r) for r in job(spark, folder).collect()]
        assert bag(found) == bag(extremes(least))
        keys = [(r[0] or "", r[4]) for r in found]
        assert keys == sorted(keys)
    assert bag(jobs.literal_tag(spark, folder).collect()) == bag(extremes(1, ("longest",)))
    steps = dict(map(tuple, jobs.dropped_rows_audit(spark, folder).collect()))
    assert steps["with_country"] == sum(map(len, measured.values()))
    assert steps["qualifying"] == sum(len(v) for v in measured.values() if len(v) >= 2)


def test_runway_coverage(spark, folder, located):
    idents = {r["airport_ident"] for r in rows_of(folder, "runways") if r["length_ft"] is not None}
    every, covered = defaultdict(set), defaultdict(set)
    for a, c in located:
        group = (c["code"], c["name"], a["type"])
        every[group].add(a["id"])
        if a["ident"] is not None and a["ident"] in idents:
            covered[group].add(a["id"])
    assert bag(jobs.airport_runway_coverage(spark, folder).collect()) == bag(
        [(*g, len(ids), len(covered[g])) for g, ids in every.items()])


def test_surface_bands(spark, folder):
    counts = Counter(r["surface"] for r in rows_of(folder, "runways") if r["surface"] is not None)
    expected = []
    for surface, count in counts.items():
        more, fewer = (sum(n > count for n in counts.values()), sum(n < count for n in counts.values()))
        if more < 3 or fewer < 10:
            expected.append((surface, count, "top_3" if more < 3 else "bottom_10"))
    assert bag(jobs.rank_bands_surfaces(spark, folder).collect()) == bag(expected)
