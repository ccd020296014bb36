"""Join helpers that keep the big side where it is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int, at_most: int | None = None) -> DataFrame:
    """Marks ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    A larger side is returned unhinted, so the planner and adaptive execution
    pick a shuffle join instead of shipping an unbounded table to every executor.
    ``at_most`` is what ``df`` is known to hold at most; without it, ``df`` is
    computed once just to count it.
    """
    if (df.count() if at_most is None else at_most) <= max_rows:
        return F.broadcast(df)
    return df


def null_safe_match(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b,
                  [left[c].eqNullSafe(right[c]) for c in columns])


# Most qualifying group keys shipped to every task for a semi-join.
MAX_BROADCAST_KEYS = 1_000_000


def keep_groups(df: DataFrame, by: list[str], min_rows: int,
                most_groups: int | None = None) -> DataFrame:
    """Rows of ``df`` whose group (by ``by``, nulls alike) has at least ``min_rows`` rows.

    The group sizes come from a partial aggregation, so a huge group costs one
    counter per task, and the qualifying keys (one row per group) are semi-joined
    back: no row is multiplied and only ``df``'s columns survive.  The keys are
    broadcast when they are proven few, so ``df`` is not shuffled
    and a hot group does not land on one task.  The proof is ``most_groups``,
    a known bound of the number of groups, or else a count.
    """
    keys = (df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") >= min_rows).select(*by))
    keys = bounded_broadcast(keys, MAX_BROADCAST_KEYS, most_groups)
    return df.join(keys, null_safe_match(df, keys, by), "left_semi")


def skew_safe_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                   max_broadcast_rows: int, spread_by: list[str],
                   partitions: int | None = None) -> DataFrame:
    """Inner equi-join ``big[big_key] == small[small_key]`` that no single key can overload.

    When a count proves ``small`` to hold at most ``max_broadcast_rows``
    rows it is broadcast and ``big`` is joined where it is read.  Otherwise it
    is a shuffle join on (key, salt): a key carrying more than 1/P of
    ``big``'s rows (P = ``partitions``, by default the shuffle partitions, so
    there are at most P such keys and their list is safe to broadcast) is hot.
    A hot key gets salts in proportion to its share of ``big``, so the repeated
    rows of ``small`` stay below 2P when each key has one.  Each hot ``big`` row
    gets one of its key's salts from a hash of ``spread_by``
    (deterministic, so a retried task salts its rows the same way), and each
    ``small`` row of a hot key is repeated once per salt; other rows take salt
    0.  Every pair still meets exactly once, so the rows equal the plain join.
    """
    if small.count() <= max_broadcast_rows:
        return big.join(F.broadcast(small), big[big_key] == small[small_key], "inner")
    partitions = partitions or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = big.count()
    counts = (big.where(F.col(big_key).isNotNull()).groupBy(big_key)
              .agg(F.count(F.lit(1)).alias("_n")))
    hot = F.broadcast(counts.where(F.col("_n") * F.lit(partitions) > F.lit(total)).select(
        F.col(big_key).alias("_hot_key"), F.ceil(F.col("_n") * partitions / F.lit(max(total, 1))).cast("int").alias("_salts")))
    big_side = (big.join(hot, big[big_key] == hot["_hot_key"], "left")
                .withColumn("_salt_big", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
                    F.pmod(F.xxhash64(*spread_by), F.col("_salts")).cast("int")))
                .drop("_hot_key", "_salts"))
    small_side = (small.join(hot, small[small_key] == hot["_hot_key"], "left")
                  .withColumn("_salt_small", F.explode(F.sequence(
                      F.lit(0), F.coalesce(F.col("_salts") - 1, F.lit(0)))))
                  .drop("_hot_key", "_salts"))
    joined = big_side.join(
        small_side, (big_side[big_key] == small_side[small_key])
        & (big_side["_salt_big"] == small_side["_salt_small"]), "inner")
    return joined.drop("_salt_big", "_salt_small")
