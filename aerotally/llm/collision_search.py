"""Approximate nearest vectors by collision counting over single-projection arrays.

Every vector is projected on a fixed set of random directions, and each
direction keeps its projections as a sorted array.  A query opens a window
around its own projection in every array and counts how many windows hold each
vector.  Windows widen step by step (virtual rehashing: no table is built
again), and vectors that enough windows hold are compared exactly.  A query is
done once any vector as near as the worst it would keep should have been
counted often enough.

Candidates stay in their partitions, which are read as blocks of sorted arrays.
Queries travel: portions of bounded size are broadcast, one job each, and what a
task has found in earlier blocks narrows the windows of the next.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally.llm.batches import share_package
from aerotally.session import checkpoint_root

# Vector components of all queries in one broadcast: 64 MB as doubles.
PORTION_VALUES = 1 << 23

# Rows whose projections are sorted together.
BLOCK_ROWS = 1 << 14

DIRECTIONS = 64

# Share of the windows that must hold a vector before it is compared.
COLLISION_SHARE = 0.6

# Half the width of the last windows, in standard deviations of the projected
# distance to the k-th best: 68 % of the windows then hold a vector as near as that.
REACH = 1.0

# Distance that the first windows are made for, and how they widen.
FIRST_DISTANCE, GROWTH = 0.25, 2.0

_QUERIES_AT_ONCE = 256


def directions(width: int, count: int = DIRECTIONS) -> np.ndarray:
    """``count`` random directions as columns, orthogonal in runs of ``width``."""
    rng = np.random.default_rng(width)
    turns = [np.linalg.qr(rng.normal(size=(width, width if count >= width else count)))[0]
             for _ in range(-(-count // width))]
    return np.concatenate(turns, axis=1)[:, :count] * np.sqrt(width)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


class Search:
    """The ``k`` nearest of all vectors seen so far for queries of one width."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.queries = _unit(vectors)
        self.turns = directions(vectors.shape[1])
        self.places = self.queries @ self.turns
        self.scores = np.full((len(ids), k), -np.inf)
        self.names = np.zeros((len(ids), k), np.int64)

    def _keep(self, query: int, names: np.ndarray, scores: np.ndarray) -> None:
        """Merges candidates into the best of a query; an id counts once."""
        names = np.concatenate([self.names[query], names])
        scores = np.concatenate([self.scores[query], scores])
        found = (names != self.ids[query]) & (scores > -np.inf)
        names, scores = names[found], scores[found]
        if len(scores) > 4 * self.k:
            near = scores >= np.partition(scores, -self.k)[-self.k]
            if len(np.unique(names[near])) >= self.k:
                names, scores = names[near], scores[near]
        order = np.lexsort((names, -scores))
        names, scores = names[order], scores[order]
        first = np.sort(np.unique(names, return_index=True)[1])[:self.k]
        self.names[query, :len(first)] = names[first]
        self.scores[query, :len(first)] = scores[first]

    def _needed(self, rows: np.ndarray) -> np.ndarray:
        """Half the width that windows need for the distance of the k-th best."""
        worst = self.scores[rows, -1]
        return np.where(worst > -np.inf, REACH * np.sqrt(np.maximum(2 - 2 * worst, 0)), np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Searches one block of candidates for every query."""
        units = _unit(vectors)
        places = (units @ self.turns).T
        order = np.argsort(places, axis=1)
        values = np.take_along_axis(places, order, axis=1)
        for begin in range(0, len(self.ids), _QUERIES_AT_ONCE):
            self._search(np.arange(begin, min(begin + _QUERIES_AT_ONCE, len(self.ids))),
                         ids, units, order, values)

    def _search(self, active: np.ndarray, ids: np.ndarray, units: np.ndarray,
                order: np.ndarray, values: np.ndarray) -> None:
        width, count = order.shape
        enough = int(np.ceil(COLLISION_SHARE * width))
        first = active[0]
        counts = np.zeros((len(active), count), np.int32)
        low = np.array([np.searchsorted(values[j], self.places[active, j]) for j in range(width)])
        high = low.copy()
        needed = self._needed(active)
        half = np.where(np.isfinite(needed), needed, REACH * FIRST_DISTANCE)
        while len(active):
            # a sliver wider, so that equal projections lie inside despite rounding
            reach = half + 1e-9
            left = np.array([np.searchsorted(values[j], self.places[active, j] - reach, "left")
                             for j in range(width)])
            right = np.array([np.searchsorted(values[j], self.places[active, j] + reach, "right")
                              for j in range(width)])
            for at, query in enumerate(active):
                held = [order[j, a:b] for j in range(width)
                        for a, b in ((left[j, at], low[j, at]), (high[j, at], right[j, at]))
                        if a < b]
                own = counts[query - first]
                if held:
                    own += np.bincount(np.concatenate(held), minlength=count).astype(np.int32)
                met = np.flatnonzero(own >= enough)
                own[met] = -width - 1  # compared once
                self._keep(query, ids[met], (units[met] * self.queries[query]).sum(axis=1))
            needed = self._needed(active)
            more = (half < needed) & ((left > 0) | (right < count)).any(axis=0)
            active, low, high = active[more], left[:, more], right[:, more]
            half = np.minimum(half * GROWTH, needed)[more]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        known = self.scores > -np.inf
        return np.repeat(self.ids, known.sum(axis=1)), self.names[known], self.scores[known]


def _matrices(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors by width; the column ``vector`` holds no nulls."""
    ids, vectors = table.column("id").to_numpy(), table.column("vector")
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    widths = np.diff(vectors.offsets.to_numpy())
    for width in np.unique(widths):
        own = widths == width
        yield ids[own], vectors.filter(pa.array(own)).flatten().to_numpy().reshape(-1, width)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK_ROWS:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` nearest others found by cosine.

    ``vectors`` has ``vec_id`` and ``embedding``.  The score is exact, ties go to
    the smaller id.  Rows with a null id, and vectors that are null, empty, all
    zero or hold null or non-finite components take no part; vectors only meet
    vectors of their own length.  An id on several rows is found once, by its
    nearest vector, and never for itself.
    """
    spark = vectors.sparkSession
    share_package(spark)
    sound = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    rows = vectors.where(F.col("vec_id").isNotNull() & sound)
    columns = [F.col("vec_id").cast("long").alias("id"),
               F.col("embedding").cast("array<double>").alias("vector")]
    asking = rows.where(is_query).select(*columns)
    values = asking.agg(F.sum(F.size("vector"))).first()[0] or 0
    portions = -(-values // PORTION_VALUES)
    folder = f"{checkpoint_root(spark)}/nearest-{uuid.uuid4().hex}"
    schema = "query_id long, vec_id long, score double"
    spark.createDataFrame([], schema).write.parquet(folder)
    for portion in range(portions):
        queries = spark.sparkContext.broadcast(asking.where(
            F.pmod(F.xxhash64("id", "vector"), F.lit(portions)) == portion).toArrow())

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searches = {matrix.shape[1]: Search(ids, matrix, k)
                        for ids, matrix in _matrices(queries.value)}
            for block in _blocks(batches):
                for ids, matrix in _matrices(block):
                    if matrix.shape[1] in searches:
                        searches[matrix.shape[1]].add(ids, matrix)
            for done in searches.values():
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in done.found()],
                                                 ["query_id", "vec_id", "score"])

        rows.select(*columns).mapInArrow(search, schema).write.mode("append").parquet(folder)
        queries.destroy()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (spark.read.schema(schema).parquet(folder).repartition("query_id")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
