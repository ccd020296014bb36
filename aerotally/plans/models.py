"""The aviation results, as DataFrame-to-DataFrame functions.

Dependencies are plain function calls:

    countries ─ stage_countries ─┐
    airports  ─ stage_airports  ─┴─ airport_counts ─ country_rankings
    runways   ─ stage_runways   ─┬─ ranked_runways
    (staged airports, countries) ┘  runway_extremes

Joins are exact text equi-joins: nothing is trimmed, case-folded or
deduplicated, a null key matches nothing, and a key repeated on either side
multiplies rows.  Runways join airports on the text ``airport_ident``, never
the numeric ``airport_ref``.  Countries is a reference table of fixed size;
it is broadcast only after a bounded count proves it small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally import schemas
from aerotally.operators.joins import bounded_broadcast, keep_groups, skew_safe_join
from aerotally.operators.ranking import extremes_rows, group_extremes, rank_bands
from aerotally.plans.views import NUMBERED_RUNWAYS

# Largest countries table that is shipped to every task instead of shuffling airports.
MAX_BROADCAST_COUNTRIES = 100_000
# Largest located-airports table (code, name and country per airport) shipped to
# every task, so runways are joined where they are read; beyond it, a shuffle
# join whose hot keys adaptive execution splits.
MAX_BROADCAST_AIRPORTS = 1_000_000

# Tie-break for both runway orders, all ascending with nulls first.
RUNWAY_TIEBREAK = ["runway_id", "airport_ident", "airport_name", "country_name", "width_ft"]

RANKED_RUNWAY_COLUMNS = schemas.RANKED_RUNWAYS.fieldNames()
BASE_RUNWAY_COLUMNS = RANKED_RUNWAY_COLUMNS[:-2]
EXTREME_COLUMNS = schemas.RUNWAY_EXTREMES.fieldNames()


def stage_countries(countries: DataFrame) -> DataFrame:
    """All 6 country columns in declared order, unchanged."""
    return countries.select(*schemas.column_names(schemas.COUNTRY_COLUMNS))


def stage_airports(airports: DataFrame) -> DataFrame:
    """All 18 airport columns in declared order, with no cast, rename, filter or cleaning."""
    return airports.select(*schemas.column_names(schemas.AIRPORT_COLUMNS))


def stage_runways(runways: DataFrame) -> DataFrame:
    """All 20 runway columns in declared order; mixed-case names keep their spelling."""
    return runways.select(*schemas.column_names(schemas.RUNWAY_COLUMNS))


def airport_columns(airports: DataFrame) -> DataFrame:
    """Airport columns renamed to avoid clashes: ident→airport_code, name→airport_name."""
    return airports.select(
        F.col("ident").alias("airport_code"),
        F.col("name").alias("airport_name"),
        F.col("iso_country"),
    )


def country_columns(countries: DataFrame) -> DataFrame:
    return countries.select(F.col("code").alias("country_code"),
                            F.col("name").alias("country_name"))


def measured_runways(runways: DataFrame) -> DataFrame:
    """Runways that have a length; zero, negative and huge lengths stay, as do null widths."""
    return runways.where(F.col("length_ft").isNotNull())


def _countries_side(countries: DataFrame) -> DataFrame:
    return bounded_broadcast(country_columns(countries), MAX_BROADCAST_COUNTRIES)


def join_airport_country(airports: DataFrame, countries: DataFrame) -> DataFrame:
    """Each airport paired with every country whose code equals its iso_country."""
    a = airports.select(F.col("id").alias("airport_id"), "ident", "iso_country")
    c = _countries_side(countries)
    return a.join(c, a["iso_country"] == c["country_code"], "inner")


def join_runway_airport(runways: DataFrame, airports: DataFrame) -> DataFrame:
    """Each runway (any length) paired with every airport whose ident equals its airport_ident."""
    r = runways.select(F.col("id").alias("runway_id"), "airport_ident", "length_ft", "width_ft")
    a = airport_columns(airports)
    return _runways_to_airports(r, a).select(
        "runway_id", "airport_ident", "length_ft", "width_ft",
        "airport_code", "airport_name", "iso_country")


def _located_rows(airports: DataFrame, countries: DataFrame) -> DataFrame:
    a = airport_columns(airports)
    c = _countries_side(countries)
    return a.join(c, a["iso_country"] == c["country_code"], "inner")


def _located_airports(airports: DataFrame, countries: DataFrame) -> DataFrame:
    return bounded_broadcast(_located_rows(airports, countries), MAX_BROADCAST_AIRPORTS)


def _runways_to_airports(runways: DataFrame, airports: DataFrame,
                         max_broadcast_rows: int = MAX_BROADCAST_AIRPORTS) -> DataFrame:
    """Runway rows (with ``runway_id``) joined to airport rows (with ``airport_code``).

    Airports are broadcast when proven small; beyond that, the shuffle join
    salts the idents of hub airports, so a hub holding a third of all runways
    is spread over every task instead of one.
    """
    return skew_safe_join(runways, airports, "airport_ident", "airport_code",
                          max_broadcast_rows, ["runway_id"])


def join_three_way(runways: DataFrame, airports: DataFrame, countries: DataFrame) -> DataFrame:
    """Runway, airport and country in one join.

    Airports meet the broadcast countries first, on the map side, so the one
    shuffle join is runways against airports that already carry their country.
    """
    r = runways.select(F.col("id").alias("runway_id"), "airport_ident", "length_ft", "width_ft")
    located = _located_rows(airports, countries)
    return _runways_to_airports(r, located).select(
        "runway_id", "airport_ident", "length_ft", "width_ft", "airport_code",
        "airport_name", "iso_country", "country_code", "country_name")


def runway_base(runways: DataFrame, airports: DataFrame, countries: DataFrame) -> DataFrame:
    """Measured runways with airport and country; the rows that get ranked.

    The length filter is applied before the joins and reaches the parquet scan.
    """
    return join_three_way(measured_runways(runways), airports, countries).select(
        *BASE_RUNWAY_COLUMNS)


def number_runways(base: DataFrame) -> DataFrame:
    """``longest_rank`` and ``shortest_rank`` of joined runways within each country.

    Ties in length go by ``RUNWAY_TIEBREAK``; copies of a row get neighbouring
    numbers and keep one relative order in both.  ``base`` must be joined on equal
    texts: both codes are taken from ``airport_ident`` and ``iso_country``.
    """
    return base.sparkSession.sql(NUMBERED_RUNWAYS, pairs=base).select(*RANKED_RUNWAY_COLUMNS)


def ranked_runways(runways: DataFrame, airports: DataFrame, countries: DataFrame) -> DataFrame:
    """Every measured runway with airport and country, numbered within its country
    from the longest (``longest_rank``) and from the shortest (``shortest_rank``)."""
    return number_runways(runway_base(runways, airports, countries))


def airport_counts(airports: DataFrame, countries: DataFrame) -> DataFrame:
    """Airports with an ident per (country_code, country_name).

    Counts non-null idents without removing repeats; a country whose airports
    all lack an ident shows 0, a country with no airport is absent.  The
    countries side is broadcast, so the count aggregates partially on every
    task and only one small buffer per country is shuffled.
    """
    a = airports.select("ident", "iso_country")
    c = _countries_side(countries)
    paired = a.join(c, a["iso_country"] == c["country_code"], "inner")
    return paired.groupBy("country_code", "country_name").agg(
        F.count("ident").alias("airport_count"))


def rank_countries(counts: DataFrame, top: int = 3, bottom: int = 10) -> DataFrame:
    """Country rows in the top or bottom band by airport count, ties kept, labelled."""
    return rank_bands(counts, "airport_count", top, bottom, "rank_category").select(
        "country_code", "country_name", "airport_count", "rank_category")


def country_rankings(counts: DataFrame, top: int = 3, bottom: int = 10) -> DataFrame:
    """Top 3 and bottom 10 countries by airport count, ordered by label (as text),
    then count descending, then country code."""
    return sort_rankings(rank_countries(counts, top, bottom))


def sort_rankings(rankings: DataFrame) -> DataFrame:
    return rankings.orderBy(
        F.col("rank_category").asc_nulls_first(),
        F.col("airport_count").desc(),
        F.col("country_code").asc_nulls_first(),
        F.col("country_name").asc_nulls_first(),
    )


EXTREME_PAYLOAD = ["country_name", "airport_name", "length_ft", "width_ft"]


def located_airports(airports: DataFrame, countries: DataFrame) -> DataFrame:
    """Airports paired with their country: (airport_code, airport_name, iso_country,
    country_code, country_name)."""
    return _located_airports(airports, countries)


def extremes_by_country(base: DataFrame, min_runways: int = 2) -> DataFrame:
    """Longest and shortest runway of each country with ``min_runways`` measured runways.

    Same rows as taking rank 1 both ways from ``ranked_runways`` after the
    minimum, computed without numbering every runway.
    """
    picked = group_extremes(
        base, by=["iso_country"], measure="length_ft", tiebreak=RUNWAY_TIEBREAK,
        payload=["country_name", "airport_name", "length_ft", "width_ft"],
        min_rows=min_runways, labels=("longest", "shortest"), label_col="runway_type")
    return picked.select(*EXTREME_COLUMNS)


def runways_by_ident(runways: DataFrame) -> DataFrame:
    """Per airport_ident: measured runway count and its longest and shortest runway.

    Within one ident the runway tie-break reduces to (runway id, width): the
    ident, airport and country parts are the same for every runway it pairs
    with.  So the pick per ident is final whatever airports the ident matches,
    and the join downstream carries one row per ident instead of one per
    runway; a hub with a third of all runways is one partially aggregated row.
    """
    value = F.col("length_ft").cast("bigint")

    def pick(key):
        return F.min(F.struct(key.alias("_k"), F.col("id").alias("_id"),
                              F.col("width_ft").alias("_w"), "length_ft", "width_ft"))

    measured = measured_runways(runways).where(F.col("airport_ident").isNotNull())
    return measured.groupBy("airport_ident").agg(
        F.count(F.lit(1)).alias("_n"), pick(-value).alias("_top"), pick(value).alias("_low"))


def country_extremes_state(runways: DataFrame, located: DataFrame) -> DataFrame:
    """Per country: (iso_country, _rows, _top, _low), the measured runway count and
    the first runway both ways as struct minima in the full tie-break order.

    Per-ident runway summaries are joined with ``located`` (from
    ``located_airports``).  A country's count is the sum of its idents' runway
    counts over every matching airport and country row, as the row join would
    count them; its first runway both ways is the minimum of the per-ident
    picks.  States over disjoint sets of runways combine with
    ``merge_extremes_state``.
    """
    summary = runways_by_ident(runways)
    joined = summary.join(located, summary["airport_ident"] == located["airport_code"], "inner")

    def pick(side):
        chosen = F.col(side)
        return F.min(F.struct(
            chosen["_k"].alias("_k"), chosen["_id"].alias("_t0"), F.col("airport_ident").alias("_t1"),
            F.col("airport_name").alias("_t2"), F.col("country_name").alias("_t3"),
            chosen["_w"].alias("_t4"),
            F.struct(F.col("country_name"), F.col("airport_name"), chosen["length_ft"],
                     chosen["width_ft"]).alias("p")))

    return joined.groupBy("iso_country").agg(
        F.sum("_n").alias("_rows"), pick("_top").alias("_top"), pick("_low").alias("_low"))


def merge_extremes_state(states: DataFrame) -> DataFrame:
    """One ``country_extremes_state`` row per country from several stacked ones:
    counts add up and the first runway both ways is the smaller pick."""
    return states.groupBy("iso_country").agg(
        F.sum("_rows").alias("_rows"), F.min("_top").alias("_top"), F.min("_low").alias("_low"))


def extremes_from_idents(runways: DataFrame, airports: DataFrame, countries: DataFrame,
                         min_runways: int = 2) -> DataFrame:
    """Same rows as ``extremes_by_country`` over the joined runways, computed by
    joining per-ident runway summaries with the located airports."""
    state = country_extremes_state(runways, _located_airports(airports, countries))
    picked = extremes_rows(state, ["iso_country"], EXTREME_PAYLOAD, min_runways,
                           ("longest", "shortest"), "runway_type")
    return picked.select(*EXTREME_COLUMNS)


def measured_counts_by_ident(runways: DataFrame) -> DataFrame:
    """(airport_ident, runways): measured runways per non-null ident."""
    return (measured_runways(runways).where(F.col("airport_ident").isNotNull())
            .groupBy("airport_ident").agg(F.count(F.lit(1)).alias("runways")))


def runway_counts_by_country(runways: DataFrame, airports: DataFrame,
                             countries: DataFrame) -> DataFrame:
    """(iso_country, valid_runway_count): ranked runway rows per country.

    Counted from per-ident runway counts joined to the located airports, so
    each matching airport and country row adds its ident's count, exactly as
    the row join would, without moving single runways through the join.
    """
    counts = measured_counts_by_ident(runways)
    located = _located_airports(airports, countries)
    joined = counts.join(located, counts["airport_ident"] == located["airport_code"], "inner")
    return joined.groupBy("iso_country").agg(
        F.sum("runways").cast("bigint").alias("valid_runway_count"))


def sort_extremes(extremes: DataFrame) -> DataFrame:
    return extremes.orderBy(F.col("country_name").asc_nulls_first(),
                            F.col("runway_type").asc_nulls_first())


def runway_extremes(runways: DataFrame, airports: DataFrame, countries: DataFrame,
                    min_runways: int = 2) -> DataFrame:
    """Longest and shortest measured runway of each country with at least
    ``min_runways`` of them (counted after the joins), ordered by country name
    (nulls first) and runway type."""
    return sort_extremes(extremes_from_idents(runways, airports, countries, min_runways))


def qualifying_runways(ranked: DataFrame, countries: DataFrame,
                       min_runways: int = 2) -> DataFrame:
    """Ranked runways of countries with at least ``min_runways`` of them; no row multiplied.

    Each ranked runway has its country in ``countries``, so the short count of that
    table bounds the number of groups and the ranking is not computed to count them.
    """
    return keep_groups(ranked, ["iso_country"], min_runways, countries.count())


def first_ranked(ranked: DataFrame, rank_column: str) -> DataFrame:
    return ranked.where(F.col(rank_column) == 1)
