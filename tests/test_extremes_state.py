"""Per-country extremes states built from parts of the runways merge into the whole one.

The streaming extremes rely on this: each micro-batch's state is merged with
the state stored for the earlier batches.
"""

import pytest

from aerotally.operators.ranking import extremes_rows
from aerotally.plans import models
from aerotally.sources import tables
from tests.helpers import bag


@pytest.mark.parametrize("parts", [2, 5])
def test_merged_extremes_states_equal_whole_state(spark, odd, parts):
    runways = tables.read_runways(spark, odd)
    located = models.located_airports(tables.read_airports(spark, odd),
                                      tables.read_countries(spark, odd))
    whole = models.country_extremes_state(runways, located)
    pieces = runways.randomSplit([1.0] * parts, seed=11)
    stacked = models.country_extremes_state(pieces[0], located)
    for piece in pieces[1:]:
        stacked = stacked.unionByName(models.country_extremes_state(piece, located))
    merged = models.merge_extremes_state(stacked)
    assert bag(merged.collect()) == bag(whole.collect())
    rows = extremes_rows(merged, ["iso_country"], models.EXTREME_PAYLOAD, 2)
    assert bag(rows.select(*models.EXTREME_COLUMNS).collect()) == \
        bag(models.extremes_from_idents(runways, tables.read_airports(spark, odd),
                                        tables.read_countries(spark, odd)).collect())
