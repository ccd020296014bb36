"""Each table job returns the same bag of rows as its plain-SQL statement."""

import pytest

from aerotally import jobs
from aerotally.plans.sql_equivalents import BY_JOB
from tests.helpers import bag, duckdb_rows, normalize, pair_copies

ORDERED = {
    "country_rankings": ["rank_category", "airport_count", "country_code"],
    "sort_mixed": ["rank_category", "airport_count", "country_code"],
    "runway_extremes": ["country_name", "runway_type"],
    "sort_after_union": ["country_name", "runway_type"],
}


@pytest.mark.parametrize("name", sorted(BY_JOB))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    got = df.collect()
    names, expected = duckdb_rows(data_dir, BY_JOB[name])
    assert df.columns == names
    ranks = [i for i, n in enumerate(names) if n in ("longest_rank", "shortest_rank")]
    if len(ranks) == 2:
        assert pair_copies(got, ranks) == pair_copies(expected, ranks)
    else:
        assert bag(got) == bag(expected)
    if name in ORDERED:
        keys = [names.index(k) for k in ORDERED[name]]
        assert [tuple(r[i] for i in keys) for r in normalize(got)] == \
               [tuple(r[i] for i in keys) for r in normalize(expected)]
