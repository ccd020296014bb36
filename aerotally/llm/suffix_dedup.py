"""Removes every byte that lies in a long string which occurs more than once.

Passages that may repeat (see :mod:`aerotally.llm.passages`) are indexed in
shards of bounded size.  From a shard's suffix array comes its Burrows-Wheeler
transform, and from that the common prefixes of neighbouring suffixes: backward
extension of string intervals, breadth first, finds them by increasing length.
It stops at the minimum length; neighbours not separated by then share a string
that long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.batches import map_slices, others
from aerotally.llm.passages import (Tokens, by_anchor, content_keys, covered, passages, places,
                                    repeated_anchors)
from aerotally.llm.words import flat, mix

WINDOW_BYTES = 200

# Longer anchors are more, but fewer of them occur again without a whole window.
ANCHOR_BYTES = 64

# Bytes indexed at once, and the passages of one more anchor: those of crowded
# anchors are cut up before.
SHARD_BYTES = 1 << 20


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` bytes at least."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    rank = np.zeros(len(data), np.uint64)
    for k in range(8):
        rank = rank << np.uint64(8) | padded[k:k + len(data)]
    order = np.argsort(rank, kind="stable")
    new = rank[order][1:] != rank[order][:-1]
    place = np.zeros(len(data) + 1, np.int64)  # of the first suffix that starts alike
    slots, have = np.arange(len(data)), 8
    while True:
        head = np.concatenate([[True], new])
        first = slots[np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))]
        place[order[slots]] = first + 1
        tied = ~head | ~np.append(head[1:], True)
        slots, first = slots[tied], first[tied]
        if have >= depth or not len(slots):
            return order
        after = place[np.minimum(order[slots] + have, len(data))]
        keys = first << 32 | after
        by_key = np.argsort(keys, kind="stable")
        order[slots] = order[slots][by_key]
        keys = keys[by_key]
        new, have = keys[1:] != keys[:-1], 2 * have


def neighbours_alike(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` shares ``length`` bytes with the one before it."""
    count = len(data)
    transform = data[order - 1]
    step = np.empty(count, np.int64)  # where each suffix goes when its preceding byte is added
    step[np.argsort(transform, kind="stable")] = np.arange(count)
    symbols = np.flatnonzero(np.bincount(transform, minlength=256))
    places = [np.flatnonzero(transform == s) for s in symbols]
    base = np.cumsum([0, *map(len, places)])
    parted = np.zeros(count + 1, bool)
    parted[[0, count]] = True
    low, high = np.array([0]), np.array([count])
    for _ in range(length):
        single = high - low == 1
        lows, highs = [step[low[single]]], [step[low[single]] + 1]
        low, high = low[~single], high[~single]
        small = high - low <= 256
        sizes = (high - low)[small]
        if len(sizes):  # the distinct preceding bytes of short intervals, row by row
            owner = np.repeat(np.arange(len(sizes)), sizes)
            rows = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            rows += low[small][owner]
            group = np.sort(owner.astype(np.int64) << 40 | transform[rows].astype(np.int64) << 32
                            | step[rows])
            cut = np.flatnonzero(np.concatenate([[True], group[1:] >> 32 != group[:-1] >> 32]))
            first = group[cut] & 0xFFFFFFFF
            lows.append(first)
            highs.append(first + np.diff(np.append(cut, len(group))))
        for k, place in enumerate(places if (~small).any() else []):
            a = np.searchsorted(place, low[~small]) + base[k]
            b = np.searchsorted(place, high[~small]) + base[k]
            lows.append(a[b > a])
            highs.append(b[b > a])
        low, high = np.concatenate(lows), np.concatenate(highs)
        new = ~parted[high]
        low, high = low[new], high[new]
        parted[high] = True
        if not len(low):
            break
    return ~parted[:-1]


def repeated_starts(data: np.ndarray, length: int) -> np.ndarray:
    """For each place whether the ``length`` bytes from there also start elsewhere.

    ``data`` may not hold the byte 0xFE, which marks its end in the transform.
    """
    data = np.append(data, np.uint8(0xFE))
    order = suffix_array(data, length)
    alike = neighbours_alike(data, order, length)
    out = np.zeros(len(data), bool)
    out[order] = alike | np.append(alike[1:], False)
    return out[:-1]


def _ranges(starts: np.ndarray, length: int) -> list[int]:
    """Union of the windows at ``starts`` as start, end, start, end..."""
    places = np.flatnonzero(starts)
    if not len(places):
        return []
    gap = np.flatnonzero(np.diff(places) > length)
    return np.stack([places[np.append(0, gap + 1)],
                     places[np.append(gap, len(places) - 1)] + length], axis=1).ravel().tolist()


def _judge(rows: list[dict], length: int) -> pa.RecordBatch:
    """The repeated ranges of a shard's passages.

    A passage that occurs as a whole more than once repeats throughout, so the
    index only decides about the others.  Anchors without any are left out of it.
    """
    whole = [r for r in rows if not r["open"]]
    rows = [r for r in rows if r["open"]]
    # 0xFF stands between passages: no UTF-8 text has it.
    data = np.frombuffer(b"".join(r["content"] + b"\xff" for r in rows), np.uint8)
    repeated = repeated_starts(data, length) if rows else np.zeros(0, bool)
    out, at = [], 0
    for row in rows:
        size = len(row["content"])
        out.append([0, size] if row["times"] > 1
                   else _ranges(repeated[at:at + size - length + 1], length))
        at += size + 1
    out += [[0, len(row["content"])] for row in whole]
    rows += whole
    keys = content_keys([r["content"] for r in rows])
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(out, pa.list_(pa.int64()))],
        ["key1", "key2", "ranges"])


def byte_tokens(column: pa.Array) -> Tokens:
    data, begins = flat(column)
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    places = np.arange(len(data) + 1)
    return Tokens(data, places[:-1], places[1:], codes[data], begins)


def _unchanged(text: bytes) -> bytes:
    return text


def repeated_ranges(docs: DataFrame, length: int = WINDOW_BYTES) -> DataFrame:
    """``doc_id``, ``version`` and ``ranges`` of bytes that occur again, as start, end..."""
    args = (byte_tokens, repeated_anchors(docs, byte_tokens, length, ANCHOR_BYTES, False), length,
            ANCHOR_BYTES, _unchanged)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = [], 0
        for group in by_anchor(batches):
            if len(group) == 1 and group[0]["times"] == 1:
                continue  # let through by the filter of anchors, but alone
            unsure = any(r["times"] == 1 for r in group)
            shard += [r | {"open": unsure} for r in group]
            size += sum(len(r["content"]) + 1 for r in group) if unsure else 64 * len(group)
            if size >= SHARD_BYTES:
                yield _judge(shard, length)
                shard, size = [], 0
        if shard:
            yield _judge(shard, length)

    found = (passages(docs, *args).sortWithinPartitions("anchor")
             .mapInArrow(run, "key1 long, key2 long, ranges array<long>")
             .where(F.size("ranges") > 0))
    moved = F.transform("ranges", lambda place: place + F.col("start"))
    return (places(docs, *args).join(found, ["key1", "key2"])
            .select("doc_id", "version", moved.alias("ranges"))
            .groupBy("doc_id", "version")
            .agg(F.flatten(F.collect_list("ranges")).alias("ranges")))


def drop_repeated(docs: DataFrame, length: int = WINDOW_BYTES) -> DataFrame:
    """The other columns of ``docs`` as ``row``, and ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``.

    Each byte of the UTF-8 text goes that lies in a string of ``length`` bytes
    which also starts anywhere else, in the same document too.  ``kept`` is
    binary, as a string may begin inside a character.  A null text is empty.
    Rows that repeat a text repeat its strings.  A row without an id neither
    loses bytes nor takes any from others.
    """
    known = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = docs.select(F.struct(*others(docs)).alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.hash("text").alias("version"),
                       F.coalesce("text", F.lit("")).alias("text"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, begins = flat(batch.column("text"))
        out = []
        for k, ranges in enumerate(batch.column("ranges")):
            own = data[begins[k]:begins[k + 1]]
            gone = covered(ranges.values.to_numpy() if ranges.is_valid else np.zeros(0, np.int64),
                           len(own))
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((len(own), int(gone.sum()), runs, own[~gone].tobytes()))
        kinds = (*[pa.int64()] * 3, pa.binary())
        return pa.RecordBatch.from_arrays(
            [batch.column("row"), *[pa.array(c, t) for c, t in zip(zip(*out), kinds)]],
            ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(repeated_ranges(known, length), ["doc_id", "version"], "left").select(
        "row", "text", "ranges")
    kind = joined.schema["row"].dataType.simpleString()
    return map_slices(joined, run, f"row {kind}, n_bytes long, n_removed long, n_spans long, "
                      "kept binary")
