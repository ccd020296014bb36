"""Similarity digests of texts from their most improbable byte windows.

The windows of 64 bytes are ranked by their information under the byte-pair
frequencies of the whole corpus.  Those that stand out from their neighbours
are hashed into a chain of Bloom filters, whose overlap, corrected for chance,
is the likeness of two texts.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.batches import id_text, map_slices, slices
from aerotally.llm.words import flat, mix
from aerotally.session import shuffle_partitions

WINDOW = 64        # bytes of a feature, and windows it is compared with
MIN_WINS = 16      # neighbourhoods in which a window must be the rarest
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5

_SEGMENT = 1 << 20
_MARGIN = 4 * WINDOW
_BASE = 0x9E3779B97F4A7C15


def pair_information(docs: DataFrame) -> np.ndarray:
    """Information in bits of each byte pair, from its frequency in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 16, np.int64)
        for batch in slices(batches):
            data, _ = flat(batch.column("text"))
            counts += np.bincount(_pairs(data), minlength=1 << 16)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])],
                                         ["pair", "times"])

    rows = (id_text(docs).select("text").mapInArrow(count, "pair long, times long")
            .groupBy("pair").agg(F.sum("times").alias("times")).collect())  # 65,536 at most
    counts = np.ones(1 << 16)
    for pair, times in rows:
        counts[pair] += times
    return -np.log2(counts / counts.sum())


def _pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]


def _selected(data: np.ndarray, information: np.ndarray) -> np.ndarray:
    """Starts of the windows that are the rarest of enough neighbourhoods."""
    sums = np.concatenate([[0.0], np.cumsum(information[_pairs(data)])])
    rarity = sums[WINDOW - 1:] - sums[:len(sums) - WINDOW + 1]
    places = np.arange(len(rarity))
    best = np.round(rarity * 1024).astype(np.int64) << 22 | (1 << 22) - 1 - places
    width = 1
    while width < WINDOW and len(best) > width:
        best = np.maximum(best[:-width], best[width:])
        width *= 2
    winners = (1 << 22) - 1 - (best & (1 << 22) - 1)
    first = np.flatnonzero(np.concatenate([[True], winners[1:] != winners[:-1]]))
    wins = np.diff(np.append(first, len(winners)))
    return winners[first][wins >= min(MIN_WINS, len(winners))]


def features(text: bytes, information: np.ndarray) -> np.ndarray:
    """Hashes of the selected windows in order; a shorter text is one feature."""
    if not text:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(text, np.uint8)
    if len(data) < WINDOW:
        data = np.pad(data, (0, WINDOW - len(data)))
    powers = np.multiply.accumulate(np.full(WINDOW, _BASE, np.uint64))
    found = []
    for start in range(0, len(data), _SEGMENT):  # windows near a cut see both sides of it
        low = max(0, start - _MARGIN)
        part = data[low:start + _SEGMENT + _MARGIN]
        if len(part) < WINDOW:
            continue
        places = _selected(part, information)
        places = places[(places >= start - low) & (places < start - low + _SEGMENT)]
        windows = part[places[:, None] + np.arange(WINDOW)].astype(np.uint64) + np.uint64(1)
        found.append(mix((windows * powers).sum(axis=1, dtype=np.uint64)))
    hashes = np.concatenate(found)
    return hashes[np.sort(np.unique(hashes, return_index=True)[1])]


def bloom_chain(hashes: np.ndarray) -> np.ndarray:
    """One row of bits per ``FILTER_FEATURES`` features."""
    chain = np.zeros((-(-len(hashes) // FILTER_FEATURES), FILTER_BITS), bool)
    row = np.arange(len(hashes)) // FILTER_FEATURES
    for k in range(HASHES):
        chain[row, (hashes >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = True
    return chain


def to_text(chain: np.ndarray) -> str:
    return base64.b64encode(np.packbits(chain)).decode()


def likeness(one: np.ndarray, two: np.ndarray) -> float:
    """Overlap of two chains beyond chance, from 0 to 1.

    Each filter of the shorter chain counts with its best partner, in
    proportion to its bits.  Equal chains score 1, an empty one against
    another 0.
    """
    if one.shape == two.shape and (one == two).all():
        return 1.0
    if not len(one) or not len(two):
        return 0.0
    if len(one) > len(two):
        one, two = two, one
    bits, others = one.sum(axis=1), two.sum(axis=1)
    common = one.astype(np.float32) @ two.T.astype(np.float32)
    chance = bits[:, None] * others / FILTER_BITS
    most = np.minimum(bits[:, None], others)
    score = np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1).max(axis=1)
    return float((score * bits).sum() / bits.sum())


def fingerprint(docs: DataFrame, information: np.ndarray) -> DataFrame:
    """``doc_id`` and ``fingerprint``; null and empty texts have an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(information)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [to_text(bloom_chain(features(t.encode(), shared.value)))
                 for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())],
                                          ["doc_id", "fingerprint"])

    return map_slices(id_text(docs), run, "doc_id long, fingerprint string")


def map_with_next(docs: DataFrame, function: Callable[[list[tuple]], pa.RecordBatch],
                  schema: str) -> DataFrame:
    """Calls ``function`` with ``(doc_id, text, text of the next document)`` rows.

    Documents follow each other by descending id, and the first follows the
    last.  They are dealt by id into as many ranges as there are shuffle
    partitions; the first document of each range is also sent to the range
    before it.  A null id comes last.
    """
    spark = docs.sparkSession
    lowest = -(1 << 63)
    rows = id_text(docs).withColumn("order", F.coalesce("doc_id", F.lit(lowest)))
    parts = shuffle_partitions(spark)
    cuts = sorted(set(rows.select(F.col("order").cast("double")).approxQuantile(
        "order", [k / parts for k in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    ranges = Bucketizer(splits=[-float("inf"), *(cuts or [0.0]), float("inf")],
                        inputCol="place", outputCol="bucket")

    def in_ranges(df: DataFrame) -> DataFrame:
        return ranges.transform(df.withColumn("place", F.col("order").cast("double"))) \
            .withColumn("bucket", F.col("bucket").cast("int")).drop("place")

    firsts = sorted(tuple(r) for r in in_ranges(rows.select("order")).groupBy("bucket")
                    .agg(F.max("order")).collect())  # one row per range
    before = [(order, firsts[(k + 1) % len(firsts)][0]) for k, (_, order) in enumerate(firsts)]
    ahead = spark.createDataFrame(before, "order long, sent_to int")
    dealt = (in_ranges(rows).join(F.broadcast(ahead), "order", "left")
             .withColumn("to", F.explode(F.array_compact(F.array(
                 F.struct(F.col("bucket").alias("bucket"), F.lit(0).alias("ahead")),
                 F.when(F.col("sent_to").isNotNull(),
                        F.struct(F.col("sent_to").alias("bucket"), F.lit(1).alias("ahead")))))))
             .select("to.bucket", "to.ahead", "order", "doc_id", "text")
             .repartitionById(len(cuts or [0.0]) + 1, F.col("bucket"))
             .sortWithinPartitions("ahead", F.desc("order"), "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in slices(batches):
            ready = []
            for ahead, doc_id, text in zip(*(batch.column(c).to_pylist()
                                             for c in ("ahead", "doc_id", "text"))):
                if last is not None:
                    ready.append((*last, text))
                last = None if ahead else (doc_id, text)
            if ready:
                yield function(ready)

    return dealt.mapInArrow(run, schema)
