"""Packs tokenized documents into as few fixed-length sequences as possible.

Vector best-fit decreasing: each sequence has a capacity of tokens, of
documents and of attention cost (the sum of squared lengths).  Pieces are
placed from the longest down, each into the open sequence that can take it
under every capacity and whose weighted residual norm is then the smallest.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.batches import id_text, map_slices, shared_file
from aerotally.llm.token_cache import piece_encoder
from aerotally.session import durable

# Pieces packed together in one task; sequences never mix two such groups.
GROUP_PIECES = 20_000

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenize(docs: DataFrame, vocabulary_file: str, end_id: int, max_tokens: int,
             with_ids: bool = False) -> DataFrame:
    """Cuts each document's ids, with ``end_id`` last, into pieces of ``max_tokens`` at most.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` and, if asked for, ``ids`` (little-endian unsigned 32-bit).
    """
    vocabulary = shared_file(docs.sparkSession, vocabulary_file)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, begins = piece_encoder(vocabulary.value, keeps_space=False).encode(
            batch.column("text"))
        rows = []
        for k, doc_id in enumerate(batch.column("doc_id").to_pylist()):
            own = np.append(ids[begins[k]:begins[k + 1]], np.array([end_id], "<u4"))
            for piece, start in enumerate(range(0, len(own), max_tokens)):
                part = own[start:start + max_tokens].tobytes()
                rows.append((doc_id, piece, start, len(part) // 4, zlib.crc32(part), part))
        columns = list(zip(*rows))
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        count = 6 if with_ids else 5
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns[:count], kinds)], names[:count])

    return map_slices(id_text(docs), run, _PIECE_SCHEMA + ", ids binary" * with_ids)


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset for pieces of these ``lengths``.

    ``capacity``: tokens, documents and attention cost of a sequence.  Each
    resource weighs as much as the pieces need of it on average.  A piece that
    exceeds a capacity by itself gets its own sequence.
    """
    need = np.stack([lengths, np.ones_like(lengths), lengths * lengths]) / np.array(
        capacity, float)[:, None]
    weights = need.mean(axis=1) if len(lengths) else np.zeros(3)
    free = np.empty((3, len(lengths)))
    used = np.zeros(len(lengths), np.int64)
    names = np.zeros(len(lengths), np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    least = need[0].min() if len(lengths) else 0
    opened = total = 0
    for item in np.argsort(-lengths, kind="stable"):
        rest = free[:, :opened] - need[:, item, None]
        norm = np.where((rest >= -1e-12).all(axis=0), weights @ (rest * rest), np.inf)
        at = int(norm.argmin()) if opened else 0
        if not opened or norm[at] == np.inf:
            at = opened
            free[:, at], used[at], names[at] = 1.0, 0, total
            opened, total = opened + 1, total + 1
        sequence[item], offset[item] = names[at], used[at]
        free[:, at] -= need[:, item]
        used[at] += lengths[item]
        if free[:, at].min() <= 0 or free[0, at] < least:  # full: the last open one moves here
            opened -= 1
            free[:, at], used[at], names[at] = free[:, opened], used[opened], names[opened]
    return sequence, offset


def pack(pieces: DataFrame, max_tokens: int, max_documents: int | None = None,
         max_cost: int | None = None, deal_by: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length``.

    Without other limits a sequence may hold ``max_tokens`` documents and cost
    ``max_tokens`` squared, which never binds before its tokens do.  Pieces are
    dealt by a hash of ``deal_by`` into groups of about ``GROUP_PIECES``, so the work
    spreads over tasks and at most one sequence a group stays partly filled.
    """
    capacity = (max_tokens, max_documents or max_tokens, max_cost or max_tokens ** 2)
    pieces = durable(pieces)
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def run(table: pa.Table) -> pa.Table:
        sequence, offset = best_fit(table.column("length").to_numpy(), capacity)
        group = table.column("pack_group")[0].as_py()
        return (table.drop_columns("pack_group")
                .append_column("sequence_id", pa.array(sequence + (group << 32)))
                .append_column("offset", pa.array(offset)))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("pack_group", F.pmod(F.xxhash64(*deal_by), F.lit(groups)))
            .groupBy("pack_group")
            .applyInArrow(run, f"{schema}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, vocabulary_file: str, end_id: int, max_tokens: int,
                   with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    A null or empty text is its end id alone.  Repeated rows are packed each.
    Ids are joined to the packed lengths, so no group of pieces holds them.
    """
    pieces = tokenize(docs, vocabulary_file, end_id, max_tokens, with_ids)
    if not with_ids:
        return pack(pieces, max_tokens)
    pieces = durable(pieces.withColumn("number", F.monotonically_increasing_id()))
    places = pack(pieces.select("number", "length"), max_tokens, deal_by=("number",))
    return pieces.join(places.drop("length"), "number").drop("number")
