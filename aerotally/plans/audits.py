"""Audits that explain what the exact joins drop.

The joins never trim or case-fold keys, so dirty keys silently lose rows.
``unmatched_join_keys`` lists, for both joins of the runway extremes job,
every key value that matches nothing, how many rows carry it, and why:
``null``, ``near_match`` (it would match after trimming spaces and
upper-casing) or ``unknown``.  ``runway_link_conflicts`` lists the runways that the
join loses or credits to another airport than their numeric reference names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.operators.joins import bounded_broadcast, skew_safe_join
from aerotally.plans import models


def normalized(key: Column) -> Column:
    return F.upper(F.trim(key))


def _unmatched(left: DataFrame, left_key: str, right_keys: DataFrame, join_name: str) -> DataFrame:
    """Key values of ``left`` with no exact match in ``right_keys`` (one column ``k``)."""
    per_key = left.groupBy(F.col(left_key).alias("key")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    exact = right_keys.select(F.col("k")).where(F.col("k").isNotNull()).distinct()
    loose = right_keys.select(normalized(F.col("k")).alias("nk")).where(
        F.col("nk").isNotNull()).distinct()
    missing = per_key.join(exact, per_key["key"] == exact["k"], "left_anti")
    near = (missing.join(loose, normalized(missing["key"]) == loose["nk"], "left_semi")
            .select(F.col("key").alias("_near_key"), F.lit(True).alias("_near")))
    classified = (missing.join(near, F.col("key").eqNullSafe(F.col("_near_key")), "left")
                  .select("key", "rows", "_near"))
    reason = (F.when(F.col("key").isNull(), F.lit("null"))
              .when(F.col("_near"), F.lit("near_match"))
              .otherwise(F.lit("unknown")))
    return classified.select(F.lit(join_name).alias("join_name"), "key",
                             reason.alias("reason"), "rows")


def unmatched_join_keys(runways: DataFrame, airports: DataFrame,
                        countries: DataFrame) -> DataFrame:
    """(join_name, key, reason, rows) for runway→airport and airport→country keys
    that match nothing; measured and unmeasured runways alike."""
    runway_side = _unmatched(runways, "airport_ident",
                             airports.select(F.col("ident").alias("k")), "runway_airport")
    airport_side = _unmatched(airports, "iso_country",
                              countries.select(F.col("code").alias("k")), "airport_country")
    return runway_side.unionByName(airport_side)


def runway_link_conflicts(runways: DataFrame, airports: DataFrame) -> DataFrame:
    """Runways whose ``airport_ref`` names another airport than their ``airport_ident``.

    ``problem`` says what the join by ident makes of them: ``lost`` if no airport has
    the ident, ``other_airport`` if one has.  Rows with one id are copies and count once.
    """
    named = airports.select(F.col("id").alias("ref_id"), F.col("ident").alias("ref_ident"),
                            F.col("name").alias("ref_name"), F.col("iso_country").alias("ref_country"))
    links = (runways.where(F.col("airport_ref").isNotNull())
             .select(F.col("id").alias("runway_id"), "airport_ident", "airport_ref")
             .dropDuplicates(["runway_id"]))
    paired = skew_safe_join(links, named.dropDuplicates(["ref_id"]), "airport_ref", "ref_id",
                            models.MAX_BROADCAST_AIRPORTS, ["runway_id"])
    conflicts = paired.where(~F.coalesce(F.col("airport_ident") == F.col("ref_ident"), F.lit(False)))
    # runways without ident match nothing; the second key keeps them off one task
    conflicts = conflicts.withColumn("spread", F.when(
        F.col("airport_ident").isNull(), F.hash("runway_id")).otherwise(0))
    idents = bounded_broadcast(
        airports.where(F.col("ident").isNotNull()).select(F.col("ident").alias("airport_ident"))
        .distinct().withColumn("spread", F.lit(0)).withColumn("known", F.lit(True)),
        models.MAX_BROADCAST_AIRPORTS)
    return conflicts.join(idents, ["airport_ident", "spread"], "left").select(
        "runway_id", F.when(F.col("known").isNull(), "lost").otherwise("other_airport").alias("problem"),
        "airport_ident", "airport_ref", "ref_ident", "ref_name", "ref_country")
