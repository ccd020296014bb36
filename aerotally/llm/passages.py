"""Finds passages that occur more than once, as a first step of substring dedup.

A window is a run of ``length`` tokens (words or bytes) of one document.  Its
anchor is the run of ``anchor`` tokens inside it with the smallest hash, so
equal windows have equal anchors wherever they stand.  Consecutive windows with
one anchor form a passage.  Only passages whose anchor occurs again can hold a
repeated window; they alone are compared, grouped by anchor.

A short phrase in many surroundings would be the anchor of passages without end.
Passages of such crowded anchors are cut into their windows; those that occur
again go on as passages of one window, each with its own hash as anchor.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.batches import map_slices
from aerotally.llm.words import mix, window_hashes
from aerotally.session import shuffles_freed

# Bits of the filter of repeated anchors that is sent to all executors.  It has
# this size for any input; a fuller one lets more passages through, no fewer.
FILTER_BITS = 1 << 28
_ROW_BITS = 1 << 15

# An anchor is crowded when the distinct passages sampled for it set this many of 64
# bits, which about 8500 passages do.  Results don't depend on it.
CROWDED_MARKS = 56
_SAMPLED = 64

_BLOCK = 1 << 22

# Text cut at once; the hashes and places of its tokens take up to 100 times as much.
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Tokens:
    """Tokens of a slice of documents."""

    data: np.ndarray      # bytes of all texts
    starts: np.ndarray    # first byte of each token
    ends: np.ndarray
    hashes: np.ndarray
    begins: np.ndarray    # first token of each document, with the end last


@dataclass(frozen=True)
class Passages:
    """Passages of a slice: document, first token, windows, anchor and a hash of each."""

    document: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray

    def where(self, mask: np.ndarray) -> Passages:
        return Passages(*(part[mask] for part in self._parts()))

    def and_also(self, more: Passages) -> Passages:
        return Passages(*map(np.concatenate, zip(self._parts(), more._parts())))

    def _parts(self) -> tuple[np.ndarray, ...]:
        return self.document, self.start, self.windows, self.anchor, self.content


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest of every ``width`` values (by their upper 40 bits)."""
    out = []
    for low in range(0, len(values) - width + 1, _BLOCK):
        part = values[low:low + _BLOCK + width - 1]
        keys = part >> np.uint64(24) << np.uint64(24) | np.arange(len(part), dtype=np.uint64)
        have = 1
        while have < width:
            step = min(have, width - have)
            keys = np.minimum(keys[:-step], keys[step:])
            have += step
        out.append((keys & np.uint64((1 << 24) - 1)).astype(np.int64) + low)
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def find_passages(tokens: Tokens, length: int, anchor: int) -> Passages:
    grams = window_hashes(tokens.hashes, anchor)
    place = sliding_argmin(grams, length - anchor + 1)
    document = np.repeat(np.arange(len(tokens.begins) - 1), np.diff(tokens.begins))
    count = len(place)
    whole = document[:count] == document[length - 1:length - 1 + count]
    first = whole.copy()
    first[1:] &= (place[1:] != place[:-1]) | ~whole[:-1]
    start = np.flatnonzero(first)
    windows = np.add.reduceat(whole.astype(np.int64), start) if len(start) else start
    content = np.zeros(len(start), np.uint64)
    for step in range(0, 2 * length - anchor, anchor):  # runs that cover the passage
        content = content * np.uint64(31) + grams[np.minimum(
            start + step, start + np.maximum(windows, 1) - 1 + length - anchor)]
    return Passages(document[start], start, windows, grams[place[start]].view(np.int64),
                    mix(content))


@dataclass(frozen=True)
class Filters:
    """Compressed bit filters; without crowded anchors the last two are empty."""

    anchors: bytes    # anchors that occur again
    crowded: bytes    # those with so many distinct passages that these are cut up
    windows: bytes    # windows of crowded anchors that occur again


def _occurrences(keys: np.ndarray, ids: np.ndarray, marks: np.ndarray,
                 across_documents: bool) -> pa.RecordBatch:
    """The distinct keys of a slice, and what tells whether they occur again."""
    order = np.argsort(keys, kind="stable")
    keys, ids, marks = keys[order], ids[order], marks[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    if across_documents:
        low = np.minimum.reduceat(ids, first) if len(first) else ids
        high = np.maximum.reduceat(ids, first) if len(first) else ids
    else:
        low = np.zeros(len(first), np.int64)
        high = (np.diff(np.append(first, len(keys))) > 1).astype(np.int64)
    marks = np.bitwise_or.reduceat(marks, first) if len(first) else marks
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[first]), pa.array(low), pa.array(high), pa.array(marks.view(np.int64))],
        ["key", "low", "high", "marks"])


def filter_bits(keys: DataFrame) -> dict[int, np.ndarray]:
    """Bit filters of ``keys``, one for each ``number``.

    They come to the driver in one job, whatever the number of partitions, and
    the shuffle files behind them go with it.
    """
    bit = F.pmod("key", F.lit(FILTER_BITS))
    with shuffles_freed(keys.sparkSession):
        rows = (keys.select("number", (bit / _ROW_BITS).cast("int").alias("row"),
                            (bit % _ROW_BITS).alias("bit"))
                .groupBy("number", "row").agg(F.bitmap_construct_agg("bit").alias("bits"))
                .collect())  # at most FILTER_BITS / _ROW_BITS rows of 4 KB a filter
    filters: dict[int, np.ndarray] = {}
    for row in rows:
        part = np.frombuffer(row["bits"], np.uint8)
        bits = filters.setdefault(row["number"], np.zeros(FILTER_BITS // 8, np.uint8))
        bits[row["row"] * len(part):(row["row"] + 1) * len(part)] = part
    return filters


def _repeated(docs: DataFrame, run: Callable[[pa.RecordBatch], pa.RecordBatch],
              across_documents: bool) -> list[bytes]:
    """Bit filters of the keys that occur again (in another document) and of the crowded ones."""
    rows = map_slices(docs, run, "key long, low long, high long, marks long",
                      max_bytes=_SLICE_BYTES).groupBy("key")
    marks = F.bit_count(F.bit_or("marks")).alias("marks")
    if across_documents:
        repeated = rows.agg(F.min("low").alias("low"), F.max("high").alias("high"), marks) \
            .where("low < high")
    else:
        repeated = rows.agg(F.count("*").alias("times"), F.max("high").alias("high"), marks) \
            .where("times > 1 or high > 0")
    number = F.explode(F.when(F.col("marks") >= CROWDED_MARKS, F.array(F.lit(0), F.lit(1)))
                       .otherwise(F.array(F.lit(0))))
    filters = filter_bits(repeated.select(number.alias("number"), "key"))
    return [zlib.compress(filters[k], 1) if k in filters else b"" for k in (0, 1)]


def repeated_anchors(docs: DataFrame, tokenize: Callable[[pa.Array], Tokens], length: int,
                     anchor: int, across_documents: bool):
    """Broadcast :class:`Filters` of what occurs again (in another document)."""
    def anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = find_passages(tokenize(batch.column("text")), length, anchor)
        ids = batch.column("doc_id").to_numpy()[found.document]
        marks = np.where(found.content % np.uint64(_SAMPLED) == 0,
                         np.uint64(1) << (found.content >> np.uint64(58)), np.uint64(0))
        return _occurrences(found.anchor, ids, marks, across_documents)

    repeated, crowded = _repeated(docs, anchors, across_documents)

    def windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = tokenize(batch.column("text"))
        found = find_passages(tokens, length, anchor)
        found = single_windows(found.where(occurs_again(crowded, found.anchor)), tokens, length)
        ids = batch.column("doc_id").to_numpy()[found.document]
        return _occurrences(found.anchor, ids, np.zeros(len(ids), np.uint64), across_documents)

    again = _repeated(docs, windows, across_documents)[0] if crowded else b""
    return docs.sparkSession.sparkContext.broadcast(Filters(repeated, crowded, again))


def single_windows(found: Passages, tokens: Tokens, length: int) -> Passages:
    """Each window as a passage of its own, with its hash as anchor."""
    if not len(found.start):
        return found
    before = np.cumsum(found.windows) - found.windows
    start = np.repeat(found.start - before, found.windows) + np.arange(found.windows.sum())
    hashes = window_hashes(tokens.hashes, length)[start]
    return Passages(np.repeat(found.document, found.windows), start, np.ones_like(start),
                    hashes.view(np.int64), hashes)


@lru_cache(maxsize=3)
def _unpacked(bits: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(bits), np.uint8) if bits else np.zeros(FILTER_BITS // 8, np.uint8)


def occurs_again(bits: bytes, anchors: np.ndarray) -> np.ndarray:
    bits, place = _unpacked(bits), anchors.astype(np.int64) % FILTER_BITS
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _contents(column: pa.Array, tokenize: Callable[[pa.Array], Tokens], bits: Filters,
              length: int, anchor: int) -> tuple[Passages, list[bytes], np.ndarray]:
    """The passages with repeated anchors, the bytes they span, and each one's first
    token in its document."""
    tokens = tokenize(column)
    found = find_passages(tokens, length, anchor)
    found = found.where(occurs_again(bits.anchors, found.anchor))
    if bits.crowded:
        crowded = occurs_again(bits.crowded, found.anchor)
        single = single_windows(found.where(crowded), tokens, length)
        found = found.where(~crowded).and_also(
            single.where(occurs_again(bits.windows, single.anchor)))
    body = tokens.data.tobytes()
    last = found.start + found.windows + length - 2
    texts = [body[a:b] for a, b in zip(tokens.starts[found.start].tolist(),
                                       tokens.ends[last].tolist())]
    return found, texts, found.start - tokens.begins[found.document]


def passages(docs: DataFrame, tokenize: Callable[[pa.Array], Tokens], bits, length: int,
             anchor: int, normalize: Callable[[bytes], bytes]) -> DataFrame:
    """Distinct passages by anchor: ``anchor``, ``content``, ``first`` document, ``times``."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, texts, _ = _contents(batch.column("text"), tokenize, bits.value, length, anchor)
        ids = batch.column("doc_id").to_numpy()[found.document]
        seen: dict[bytes, list] = {}
        for doc_id, key, text in zip(ids.tolist(), found.anchor.tolist(), texts):
            text = normalize(text)
            known = seen.get(text)
            if known is None:
                seen[text] = [key, doc_id, 1]
            else:
                known[1], known[2] = min(known[1], doc_id), known[2] + 1
        columns = list(zip(*seen.values())) or [[], [], []]
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(list(seen), pa.binary()),
             pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
            ["anchor", "content", "first", "times"])

    return (map_slices(docs, run, "anchor long, content binary, first long, times long",
                       max_bytes=_SLICE_BYTES)
            .repartition("anchor").groupBy("anchor", "content")
            .agg(F.min("first").alias("first"), F.sum("times").alias("times")))


def places(docs: DataFrame, tokenize: Callable[[pa.Array], Tokens], bits, length: int,
           anchor: int, normalize: Callable[[bytes], bytes]) -> DataFrame:
    """Where the passages stand: ``doc_id``, ``version`` (a hash of the text, which
    tells apart rows that repeat an id), ``start`` (token of the document) and keys."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, texts, start = _contents(batch.column("text"), tokenize, bits.value, length, anchor)
        keys = content_keys([normalize(t) for t in texts])
        return pa.RecordBatch.from_arrays(
            [pa.array(batch.column("doc_id").to_numpy()[found.document]),
             pa.array(batch.column("version").to_numpy()[found.document]),
             pa.array(start), pa.array(keys[:, 0]), pa.array(keys[:, 1])],
            ["doc_id", "version", "start", "key1", "key2"])

    return map_slices(docs.withColumn("version", F.hash("text")), run,
                      "doc_id long, version int, start long, key1 long, key2 long",
                      max_bytes=_SLICE_BYTES)


def content_keys(contents: list[bytes]) -> np.ndarray:
    """128 bits that stand for each passage's content, as two columns."""
    digests = b"".join([hashlib.blake2b(c, digest_size=16).digest() for c in contents])
    return np.frombuffer(digests, "<i8").reshape(-1, 2)


def by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows of a partition sorted by ``anchor``, one list per anchor."""
    group: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if group and group[0]["anchor"] != row["anchor"]:
                yield group
                group = []
            group.append(row)
    if group:
        yield group


def covered(ranges: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` tokens lie in ``ranges``, given as start, end, start, end..."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, ranges[::2], 1)
    np.add.at(edges, ranges[1::2], -1)
    return np.cumsum(edges[:-1]) > 0
