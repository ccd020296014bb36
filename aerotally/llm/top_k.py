"""Exact top-k search by inner product over sorted lists, without random access.

Every component of the candidates is a list sorted by its value.  Queries read
all lists from their favourable ends, in step and several queries at a time, and
keep for each candidate a lower and an upper bound of its score.  A query stops
when hardly a candidate outside its best ``k`` can still qualify, or when the next
step would reach the ends of the lists, and resolves the final scores of those left.

Candidates and queries are dealt into blocks of about a fixed size.  Every block
of queries meets every block of candidates in a group of its own, and the
groups' best ``k`` are merged, so only the number of groups grows with the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally.llm.batches import share_package

CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 1024
# Queries that read the lists together; each holds a bound for every candidate.
QUERIES_AT_ONCE = 32


def sorted_lists(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each column, the rows in ascending order of their value, and the values."""
    columns = matrix.T.copy()
    order = np.argsort(columns, axis=1, kind="stable")
    return order.astype(np.int32), np.take_along_axis(columns, order, axis=1)


def read_lists(order: np.ndarray, values: np.ndarray, part: slice,
               unread: np.ndarray) -> np.ndarray:
    """Lists by candidates: the values in ``part`` of each list, and ``unread`` for all others."""
    known = np.empty(order.shape)
    for row, places, found, rest in zip(known, order[:, part], values[:, part], unread):
        row.fill(rest)
        row[places] = found
    return known


def bounds(queries: np.ndarray, order: np.ndarray, values: np.ndarray, depth: int,
           below: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Queries by candidates: scores after reading ``depth`` entries of each list.

    Positive weights read the largest values of a list and take ``below`` for those
    not read; negative weights read the smallest and take ``above``.
    """
    largest, smallest = slice(order.shape[1] - depth, None), slice(0, depth)
    scores = np.maximum(queries, 0.0) @ read_lists(order, values, largest, below)
    scores += np.minimum(queries, 0.0) @ read_lists(order, values, smallest, above)
    return scores


def search(queries: np.ndarray, order: np.ndarray, values: np.ndarray,
           wanted: np.ndarray) -> list[np.ndarray]:
    """For each query, candidates that may be among its ``wanted`` best, ties included.

    Values are whole numbers whose sums stay below 2**53, so floats hold them
    exactly.
    """
    count = order.shape[1]
    left = [np.arange(count)] * len(queries)
    unsettled = np.arange(len(queries))
    depth, step = 0, max(1, count // 8)
    while len(unsettled) and depth + step < count:
        depth, step = depth + step, step * 2
        lower = bounds(queries[unsettled], order, values, depth, values[:, 0], values[:, -1])
        places = count - np.minimum(wanted[unsettled], count)
        least = [np.partition(row, place)[place] for row, place in zip(lower, places)]
        del lower
        upper = bounds(queries[unsettled], order, values, depth,
                       values[:, -depth], values[:, depth - 1])
        for i, row, bar in zip(unsettled, upper, least):
            left[i] = np.flatnonzero(row >= bar - 0.5)
        del upper
        unsettled = np.array([i for i in unsettled if len(left[i]) > 2 * wanted[i]], int)
    return left


def _search_group(table: pa.Table, k: int) -> pa.Table:
    """The ``k`` best candidates of one group for each of its queries."""
    ids, asks = table.column("id").to_numpy(), table.column("asks").to_numpy()
    vectors = table.column("vector").combine_chunks()
    widths = np.diff(vectors.offsets.to_numpy())
    out = [np.zeros((3, 0), np.int64)]
    for width in np.unique(widths[asks]):
        chosen = widths == width
        matrix = vectors.filter(pa.array(chosen)).flatten().to_numpy().reshape(-1, width)
        own, query = ids[chosen], asks[chosen]
        names, candidates = own[~query], matrix[~query]
        query_ids, queries = own[query], matrix[query]
        del matrix
        if not len(names):
            continue
        order, values = sorted_lists(candidates)
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            some = slice(start, start + QUERIES_AT_ONCE)
            wanted = np.array([k + np.count_nonzero(names == i) for i in query_ids[some]])
            for query_id, vector, left in zip(query_ids[some], queries[some],
                                              search(queries[some], order, values, wanted)):
                left = left[names[left] != query_id]
                scores = candidates[left] @ vector
                best = np.lexsort((names[left], -scores))[:k]
                out.append(np.stack([np.full(len(best), query_id), names[left][best],
                                     scores[best]]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.concatenate(out, axis=1))))


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 1024) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score`` of each query's ``k`` best others.

    ``vectors`` has ``vec_id`` and ``embedding``; each component ``x`` counts as
    ``floor(scale * x)``.  Ties go to the smaller id.  Rows with a null id, a
    null or empty vector, a null or non-finite component take no part, and
    vectors only meet vectors of their own length.  Exact copies of a row count
    once; rows that share an id are never found for each other.
    """
    share_package(vectors.sparkSession)
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull() & finite & (F.size("embedding") > 0))
            .select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector"),
                    F.coalesce(is_query, F.lit(False)).alias("asks")).distinct())
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    deal = F.xxhash64("id")
    blocks, query_blocks = -(-count // CANDIDATE_BLOCK) or 1, -(-asking // QUERY_BLOCK) or 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = rows.select("id", "vector", F.lit(False).alias("asks"),
                             F.pmod(deal, F.lit(blocks)).cast("int").alias("block"),
                             every(query_blocks).alias("query_block"))
    queries = rows.where("asks").select("id", "vector", "asks", every(blocks).alias("block"),
                                        F.pmod(deal, F.lit(query_blocks)).cast("int")
                                        .alias("query_block"))
    found = (candidates.unionByName(queries).groupBy("block", "query_block")
             .applyInArrow(lambda table: _search_group(table, k),
                           "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
