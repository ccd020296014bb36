"""Ranking operators that stay balanced when one group holds a third of the rows.

* ``measure_ranks`` / ``rank_by_measure``: RANK() from above and from below,
  computed on the histogram of measure values instead of the rows.  A
  histogram of counts has at most sqrt(2N) rows for N counted rows, so the
  single ordered pass over it stays small whatever the input size.
* ``rank_bands``: the rows ranked within the top N or bottom M, ties kept.
  Only histogram rows inside a band survive, at most N + M of them, so the
  join back is a broadcast with a size bound proven by construction.
* ``group_extremes``: the first row of each group in both directions of a
  measure, as one partial aggregation (no window, no self-join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.functions.labels import band_label
from aerotally.session import durable


def measure_ranks(df: DataFrame, measure: str, desc_name: str = "rank_desc",
                  asc_name: str = "rank_asc") -> DataFrame:
    """One row per distinct ``measure`` value with both ranks.

    ``desc_name`` is 1 plus the number of rows with a larger value and
    ``asc_name`` 1 plus the number with a smaller one, exactly RANK() over the
    rows (nulls last from above, first from below).
    """
    hist = df.groupBy(measure).agg(F.count(F.lit(1)).alias("_freq"))
    down = (Window.orderBy(F.col(measure).desc_nulls_last())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    up = (Window.orderBy(F.col(measure).asc_nulls_first())
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return hist.select(
        F.col(measure),
        (F.sum("_freq").over(down) - F.col("_freq") + 1).cast("int").alias(desc_name),
        (F.sum("_freq").over(up) - F.col("_freq") + 1).cast("int").alias(asc_name),
    )


def _attach(df: DataFrame, ranks: DataFrame, measure: str, broadcast: bool) -> DataFrame:
    ranks = ranks.withColumnRenamed(measure, "_measure")
    if broadcast:
        ranks = F.broadcast(ranks)
    cond = df[measure].eqNullSafe(ranks["_measure"])
    return df.join(ranks, cond, "inner").drop("_measure")


def rank_by_measure(df: DataFrame, measure: str, desc_name: str | None = "rank_desc",
                    asc_name: str | None = "rank_asc") -> DataFrame:
    """``df`` with RANK() by ``measure`` from above and/or below; every row kept.

    ``df`` feeds both the histogram and the join back, so it is materialized
    once (it is usually an aggregate, far smaller than its source).
    """
    df = durable(df)
    ranks = measure_ranks(df, measure, desc_name or "_rank_desc", asc_name or "_rank_asc")
    out = _attach(df, ranks, measure, broadcast=False)
    return out.drop(*[c for c in ("_rank_desc", "_rank_asc") if c in out.columns])


def rank_bands(df: DataFrame, measure: str, top: int = 3, bottom: int = 10,
               label_col: str = "rank_category", keep_ranks: bool = False,
               desc_name: str = "rank_desc", asc_name: str = "rank_asc") -> DataFrame:
    """Rows ranked within ``top`` from above or ``bottom`` from below, labelled.

    Ties at a boundary are all kept; a row in both bands is labelled as top.
    ``df`` is materialized once, since the histogram and the join back both read it.
    """
    df = durable(df)
    ranks = measure_ranks(df, measure, desc_name, asc_name)
    in_band = (F.col(desc_name) <= top) | (F.col(asc_name) <= bottom)
    ranks = (ranks.where(in_band)
             .withColumn(label_col, band_label(F.col(desc_name), F.col(asc_name), top, bottom)))
    out = _attach(df, ranks, measure, broadcast=True)
    if not keep_ranks:
        out = out.drop(desc_name, asc_name)
    return out


def extremes_state(df: DataFrame, by: list[str], measure: str, tiebreak: list[str],
                   payload: list[str]) -> DataFrame:
    """Per group: measured row count and the first row both ways (as structs).

    An aggregation of a count and two struct minima: it combines partially
    before the shuffle, and in a stream it is the whole per-group state.
    """
    value = F.col(measure).cast("bigint")
    ties = [F.col(c).alias(f"_t{i}") for i, c in enumerate(tiebreak)]
    body = F.struct(*[F.col(c) for c in payload]).alias("p")
    top = F.min(F.struct((-value).alias("_k"), *ties, body))
    low = F.min(F.struct(value.alias("_k"), *ties, body))
    return (df.where(F.col(measure).isNotNull())
            .groupBy(*by)
            .agg(F.count(F.lit(1)).alias("_rows"), top.alias("_top"), low.alias("_low")))


def extremes_rows(state: DataFrame, by: list[str], payload: list[str], min_rows: int = 2,
                  labels: tuple[str, str] = ("longest", "shortest"),
                  label_col: str = "runway_type") -> DataFrame:
    """Two labelled rows per group of ``extremes_state`` with at least ``min_rows`` rows."""
    both = F.array(
        F.struct(F.lit(labels[0]).alias(label_col), F.col("_top.p").alias("p")),
        F.struct(F.lit(labels[1]).alias(label_col), F.col("_low.p").alias("p")),
    )
    exploded = state.where(F.col("_rows") >= min_rows).select(*by, F.inline(both))
    return exploded.select(*by, label_col, *[F.col("p").getField(c).alias(c) for c in payload])


def group_extremes(df: DataFrame, by: list[str], measure: str, tiebreak: list[str],
                   payload: list[str], min_rows: int = 2,
                   labels: tuple[str, str] = ("longest", "shortest"),
                   label_col: str = "runway_type") -> DataFrame:
    """Largest and smallest row of each group with at least ``min_rows`` measured rows.

    Each qualifying group gives two rows, labelled ``labels[0]`` (largest
    ``measure``) and ``labels[1]`` (smallest); ties go to the row first in
    ``tiebreak`` (ascending, nulls first) in both directions, so one row may
    fill both.  Rows with a null measure take no part.  Computed as a single
    aggregation, so a hot group never lands whole on one task.
    """
    state = extremes_state(df, by, measure, tiebreak, payload)
    return extremes_rows(state, by, payload, min_rows, labels, label_col)
