"""What the results owe to single deliveries: the lines behind an extreme runway,
and what the rejected files would have added."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.operators.joins import bounded_broadcast, null_safe_match
from aerotally.operators.ranking import group_extremes
from aerotally.plans import models
from aerotally.session import durable
from aerotally.sources.feeds import DELIVERY, FeedLoad

# Columns in which a delivered record equals the part of a result that rests on it,
# and the names these columns have in the result.
RESTS_ON = {
    "runways": {"id": "runway_id", "airport_ident": "airport_ident", "length_ft": "length_ft",
                "width_ft": "width_ft"},
    "airports": {"ident": "airport_code", "name": "airport_name", "iso_country": "iso_country"},
    "countries": {"code": "country_code", "name": "country_name"},
}

# Most extremes sent to every task: two for each country code.
MAX_BROADCAST_EXTREMES = 1_000_000


def trace_extremes(load: FeedLoad, min_runways: int = 2) -> DataFrame:
    """Every loaded record that a country's longest or shortest runway rests on.

    Text and numbers compare exactly and nulls equal each other, so a record that was
    delivered several times is listed at each place.
    """
    base = models.runway_base(*[load.table(feed) for feed in ("runways", "airports", "countries")])
    extremes = durable(group_extremes(
        base, ["iso_country"], "length_ft", models.RUNWAY_TIEBREAK,
        [c for c in models.BASE_RUNWAY_COLUMNS if c != "iso_country"], min_runways))
    found = []
    for feed, columns in RESTS_ON.items():
        wanted = bounded_broadcast(extremes.select(
            F.col("iso_country").alias("country"), "runway_type", F.col("length_ft").alias("length"),
            *[F.col(there).alias(here) for here, there in columns.items()]), MAX_BROADCAST_EXTREMES)
        records = load.delivered_rows(feed, latest_only=True)
        found.append(records.join(wanted, null_safe_match(records, wanted, list(columns))).select(
            F.col("country").alias("iso_country"), "runway_type", F.col("length").alias("length_ft"),
            F.lit(feed).alias("feed"), records["id"].alias("record_id"), *DELIVERY,
            F.col("record_line").cast("int").alias("line_no")))
    return reduce(DataFrame.unionByName, found)


def _totals(tables: dict[str, DataFrame], prefix: str) -> DataFrame:
    """Airports and ranked runways of each country, as two columns named by ``prefix``."""
    country = ["country_code", "country_name"]
    located = models.located_airports(tables["airports"], tables["countries"])
    runways = models.measured_counts_by_ident(tables["runways"])
    counted = (runways.join(located, runways["airport_ident"] == located["airport_code"])
               .groupBy(*country).agg(F.sum("runways").alias("n")))
    airports = models.airport_counts(tables["airports"], tables["countries"])
    return (airports.select(*country, F.col("airport_count").alias(f"{prefix}_airports"),
                            F.lit(0).cast("bigint").alias(f"{prefix}_runways"))
            .unionByName(counted.select(*country, F.lit(0).cast("bigint").alias(f"{prefix}_airports"),
                                        F.col("n").alias(f"{prefix}_runways"))))


def missing_from_results(loaded: dict[str, DataFrame], salvaged: dict[str, DataFrame]) -> DataFrame:
    """Countries whose airports or runways would be more with the ``salvaged`` rows."""
    full = {feed: rows.unionByName(salvaged[feed]) for feed, rows in loaded.items()}
    names = ["loaded_airports", "full_airports", "loaded_runways", "full_runways"]
    counts = _totals(loaded, "loaded").unionByName(_totals(full, "full"), allowMissingColumns=True)
    return (counts.groupBy("country_code", "country_name")
            .agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in names])
            .where("loaded_airports != full_airports or loaded_runways != full_runways"))
