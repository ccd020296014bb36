"""Mines collocations: word sequences that occur more often than their parts suggest.

Phrases are found as Toivonen's algorithm finds frequent sets.  A sample of the
documents proposes phrases.  A pass over all documents then counts, exactly, the
proposals and their negative border: every phrase whose shorter parts were all
proposed.  Border phrases that turn out to be frequent open up longer phrases
that nobody has counted; another pass counts those, until none is left open.  A
phrase is never more frequent than its parts, so none is missed.

Phrases are counted and compared as tuples of 64-bit word hashes (which differ by
language); only the best are given their text, in a last pass.  Tasks know the
proposals by a bit filter of fixed size.  A full filter lets more phrases be
counted, no fewer.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally.llm.batches import map_slices
from aerotally.llm.passages import FILTER_BITS, filter_bits, occurs_again
from aerotally.llm.words import flat, mix, span_hashes, word_spans
from aerotally.operators.joins import skew_safe_join
from aerotally.session import checkpoint_root, durable, shuffle_partitions

# One document in so many belongs to the sample, which proposes phrases that
# occur in it this often.
SAMPLE_PART, LEAST_IN_SAMPLE = 8, 2

# Bytes that end a piece of text, and those that end a word.
_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_ENDS_WORD = _ENDS_PIECE | np.isin(np.arange(256), list(b" \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Text handled at once; the keys and places of its phrases take up to 60 times as much.
_SLICE_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of ``data`` as an array of texts."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    places = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)),
                                       pa.py_buffer(data[places]))


def _longer(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of phrases that go on by one more word."""
    return mix(keys * _STEP + words)


class Phrases:
    """The phrases of a slice of documents, from single words up."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = flat(batch.column("text"))
        self.starts, self.ends = word_spans(data, offsets, _ENDS_WORD)
        self.document = np.searchsorted(offsets, self.starts, side="right") - 1
        pieces = np.cumsum(_ENDS_PIECE[data], dtype=np.int32)[self.starts]
        self.joined = (np.diff(pieces) == 0) & (np.diff(self.document) == 0)
        self.langs = batch.column("lang").to_numpy()
        salt = self.langs.view(np.uint64)[self.document]
        self.words = mix(span_hashes(data, self.starts, self.ends, fold_case=True) ^ salt)
        self.text = _LOWER[data]
        self.size, self.keys = 1, self.words
        self.whole = np.ones(len(self.words), bool)

    def lengthen(self) -> None:
        """Goes on to the phrases of one more word."""
        self.keys = _longer(self.keys[:-1], self.words[self.size:])
        self.whole = self.whole[:-1] & self.joined[self.size - 1:]
        self.size += 1

    def distinct(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of the distinct phrases among ``chosen``, where each stands, how often it occurs."""
        places = np.flatnonzero(chosen)
        keys, first, times = np.unique(self.keys[places], return_index=True, return_counts=True)
        return keys.view(np.int64), places[first], times

    def word_hashes(self, places: np.ndarray, longest: int) -> list[np.ndarray]:
        """The phrases at ``places`` as columns of word hashes, 0 after their last word."""
        return [self.words[places + k].view(np.int64) if k < self.size
                else np.zeros(len(places), np.int64) for k in range(longest)]

    def texts(self, places: np.ndarray) -> pa.Array:
        words = [_strings(self.text, self.starts[places + k], self.ends[places + k])
                 for k in range(self.size)]
        return pc.binary_join_element_wise(*words, " ") if self.size > 1 else words[0]


def _sums(docs: DataFrame, names: list[str],
          count: Callable[[Phrases], Iterator[list[np.ndarray]]]) -> DataFrame:
    """Sums ``times`` by ``names`` over the columns that ``count`` gives for slices of documents."""
    columns = [*names, "times"]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[np.zeros(0, np.int64)] * len(columns), *count(Phrases(batch))]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                          columns)

    schema = ", ".join(f"{name} long" for name in columns)
    return (map_slices(docs, run, schema, max_bytes=_SLICE_BYTES)
            .groupBy(*names).agg(F.sum("times").alias("times")))


def _proposals(docs: DataFrame, longest: int) -> DataFrame:
    """Keys of the phrases shorter than ``longest`` that the sample proposes."""
    def count(phrases: Phrases) -> Iterator[list[np.ndarray]]:
        while phrases.size < longest and len(phrases.keys):
            keys, _, times = phrases.distinct(phrases.whole)
            yield [keys, times]
            phrases.lengthen()

    return _sums(docs.where("sampled"), ["key"], count).where(F.col("times") >= LEAST_IN_SAMPLE)


def _filter(keys: DataFrame, known: bytes = b"") -> bytes:
    """A compressed bit filter of ``keys`` and of what ``known`` holds."""
    bits = filter_bits(keys.select(F.lit(0).alias("number"), "key")).get(0)
    if bits is None:
        bits = np.zeros(FILTER_BITS // 8, np.uint8)
    if known:
        bits |= np.frombuffer(zlib.decompress(known), np.uint8)
    return zlib.compress(bits, 1)


def _word_columns(longest: int) -> list[str]:
    return [f"w{k}" for k in range(longest)]


def _count(docs: DataFrame, proposed: bytes, before: bytes, longest: int) -> DataFrame:
    """Exact counts of all phrases whose parts are ``proposed`` but were not all ``before``.

    The first pass (nothing before) counts every word, and all words of a language
    as its phrase of no words.
    """
    filters = docs.sparkSession.sparkContext.broadcast((proposed, before))

    def count(phrases: Phrases) -> Iterator[list[np.ndarray]]:
        new, old = filters.value

        def counted(chosen: np.ndarray) -> list[np.ndarray]:
            _, places, times = phrases.distinct(chosen)
            return [phrases.langs[phrases.document[places]],
                    *phrases.word_hashes(places, longest), times]

        if not old:
            words = np.bincount(phrases.document, minlength=len(phrases.langs))
            yield [phrases.langs, *[np.zeros(len(words), np.int64)] * longest, words]
            yield counted(phrases.whole)
        while phrases.size < longest and len(phrases.keys) > 1:
            inside = phrases.whole & occurs_again(new, phrases.keys.view(np.int64))
            chosen = inside[:-1] & inside[1:]
            if old:
                earlier = occurs_again(old, phrases.keys.view(np.int64))
                chosen &= ~(earlier[:-1] & earlier[1:])
            phrases.lengthen()
            yield counted(chosen & phrases.whole)

    return _sums(docs, ["lang", *_word_columns(longest)], count)


def _keys(phrases: DataFrame, longest: int, unlike: bytes = b"") -> DataFrame:
    """Keys of ``phrases``, but for those that the filter ``unlike`` holds."""
    known = phrases.sparkSession.sparkContext.broadcast(unlike)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, *more = [c.to_numpy().view(np.uint64) for c in batch.columns]
            for words in more:
                keys = np.where(words == 0, keys, _longer(keys, words))
            keys = keys.view(np.int64)
            if known.value:
                keys = keys[~occurs_again(known.value, keys)]
            yield pa.RecordBatch.from_arrays([pa.array(keys)], ["key"])

    return phrases.select(*_word_columns(longest)).mapInArrow(run, "key long")


def _frequent(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """``lang``, word hashes and ``times`` of all phrases that occur ``least`` times or more.

    The phrase of no words has the number of all words of its language.
    """
    folder = f"{checkpoint_root(docs.sparkSession)}/phrases-{uuid.uuid4().hex}"
    before, proposed = b"", _filter(_proposals(docs, longest))
    for number in range(longest):  # pass k leaves no phrase of k words open
        _count(docs, proposed, before, longest).where(
            (F.col("times") >= least) | (F.col("w0") == 0)).write.parquet(f"{folder}/{number}")
        shorter = docs.sparkSession.read.parquet(f"{folder}/{number}").where(
            (F.col("w0") != 0) & (F.col(f"w{longest - 1}") == 0))
        opened = _keys(shorter, longest, proposed)
        if opened.isEmpty():
            break
        before, proposed = proposed, _filter(opened, proposed)
    return docs.sparkSession.read.parquet(*[f"{folder}/{k}" for k in range(number + 1)])


def _with_texts(docs: DataFrame, phrases: DataFrame, longest: int) -> DataFrame:
    """``phrases`` with ``name``, their language's name, and ``phrase``, their text."""
    wanted = docs.sparkSession.sparkContext.broadcast(_filter(_keys(phrases, longest)))
    columns = _word_columns(longest)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, parts = Phrases(batch), []
        while True:
            _, places, _ = found.distinct(
                found.whole & occurs_again(wanted.value, found.keys.view(np.int64)))
            parts.append(pa.RecordBatch.from_arrays(
                [*map(pa.array, found.word_hashes(places, longest)),
                 batch.column("name").take(pa.array(found.document[places])),
                 found.texts(places)], [*columns, "name", "phrase"]))
            if found.size == longest or not len(found.keys):
                return pa.concat_batches(parts)
            found.lengthen()

    schema = ", ".join([*[f"{c} long" for c in columns], "name string, phrase string"])
    texts = map_slices(docs, run, schema, max_bytes=_SLICE_BYTES).dropDuplicates(columns)
    return phrases.join(texts, columns)


def _best(rows: DataFrame, limit: int, order: list[Column]) -> DataFrame:
    """The first ``limit`` rows of each language with their ``rank``.

    Parts of a language are ranked first, so that no task gets it whole.
    """
    parts = F.pmod(F.xxhash64("words"), F.lit(shuffle_partitions(rows.sparkSession)))
    rows = rows.withColumn("part", parts)
    for by in (["lang", "part"], ["lang"]):
        rows = rows.withColumn("rank", F.row_number().over(
            Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= limit)
    return rows.drop("part")


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, covered: int = 50,
                 limit: int = 2000) -> DataFrame:
    """The ``limit`` best phrases of 2 to ``longest`` words in each language.

    ``docs`` has ``doc_id``, ``lang`` (null: ``und``) and ``text`` (null: empty).
    A phrase stands within a piece of text between punctuation or line ends, with
    A-Z lower-cased.  It occurs ``a`` times, ``least`` or more.  Cut in two parts,
    which occur ``l`` and ``r`` times, it scores ``floor(1000000 * a * a / (l * r))``; the cut
    with the lowest score counts, the earliest on a tie.  Phrases that occur in a
    longer one ``covered`` percent of the time are left to it.  ``n`` is the number
    of words in the language.  Ties in rank go to the higher ``a``, then to the
    phrase first in byte order.  Repeated rows count each time; no documents, no rows.
    """
    name = F.coalesce(F.col("lang"), F.lit("und"))
    docs = docs.select(name.alias("name"), F.coalesce(F.col("text"), F.lit("")).alias("text"),
                       F.xxhash64(name).alias("lang"),
                       (F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_PART)) == 0).alias("sampled"))
    columns = _word_columns(longest)
    counts = _frequent(docs, least, longest).withColumn("words", F.struct(*columns))
    known = counts.where("w0 != 0").select(F.col("words").alias("part"), "times")

    def part(words: list[str]) -> Column:
        return F.struct(*[F.col(words[k]).alias(c) if k < len(words) else F.lit(0).cast("long")
                          .alias(c) for k, c in enumerate(columns)])

    # both parts of every cut; the longest are the phrases of one word less
    cuts = range(1, longest)
    size = sum((F.col(c) != 0).cast("int") for c in columns)
    parts = counts.where("w1 != 0").select("lang", "words", F.col("times").alias("a"), F.inline(
        F.array_compact(F.array(*[
            F.when(F.col(columns[k]) != 0, F.struct(
                F.lit(f"{side}{k}").alias("side"), part(words).alias("part"),
                ((size > 2) & (size - 1 == left)).alias("longest")))
            for k in cuts for side, words, left in (("l", columns[:k], F.lit(k)),
                                                    ("r", columns[k:], size - k))]))))
    # what a phrase stands in, is no more frequent
    longer = (parts.where("longest").groupBy(F.col("part").alias("words"))
              .agg(F.max("a").alias("longer")))
    times = [F.max(F.when(F.col("side") == f"{side}{k}", F.col("times"))).alias(f"{side}{k}")
             for k in cuts for side in "lr"]
    score = "(1000000 * cast(a as decimal(15, 0)) * a) div (cast(l{0} as decimal(15, 0)) * r{0})"
    worst = F.array_min(F.array(*[
        F.when(F.col(f"l{k}").isNotNull(), F.struct(
            F.expr(score.format(k)).alias("score"), F.lit(k).alias("cut"),
            F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))) for k in cuts]))
    scored = (skew_safe_join(parts.drop("longest"), known.withColumnRenamed("part", "known"),
                             "part", "known", 0, ["words"])
              .groupBy("lang", "words", "a").agg(*times).withColumn("worst", worst)
              .join(longer, "words", "left")
              .where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
              .select("lang", "words", "a", "worst.l", "worst.r", "worst.score"))
    scored = durable(scored)

    order = [F.desc("score"), F.desc("a")]
    last = (_best(scored, limit, order).groupBy("lang")
            .agg(F.min(F.struct("score", "a")).alias("last")))
    ahead = scored.join(last, "lang").where(F.struct("score", "a") >= F.col("last"))
    named = _with_texts(docs, ahead.select("*", "words.*").drop("last"), longest)
    totals = counts.where("w0 = 0").select("lang", F.col("times").alias("n"))
    return _best(named, limit, [*order, F.col("phrase")]).join(totals, "lang").select(
        F.col("name").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l",
        "r", "n", "score")
