"""Removes word passages that stand already in an earlier document.

Suffix automata of reference passages give the matching statistics: for every
place in a document the longest run of words ending there that the reference
holds, and the earliest document that holds it.  A single automaton of the
corpus has no bound, and sending every shard of it to every document would cost
the square of the corpus.  So the reference is sharded by anchor (see
:mod:`aerotally.llm.passages`), and an automaton only meets the passages that
share its anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.batches import map_slices, others
from aerotally.llm.passages import (Tokens, by_anchor, content_keys, covered, passages,
                                    places, repeated_anchors)
from aerotally.llm.words import flat, span_hashes, word_spans

WINDOW_WORDS = 13
ANCHOR_WORDS = 5


class SuffixAutomaton:
    """Suffix automaton of word sequences, added in the order of their documents."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.first = [None]  # earliest document that holds the state's words

    def _state(self, length: int, moves: dict, link: int, first) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.next) - 1

    def _split(self, state: int, word, after: int) -> int:
        """A copy of ``after`` for the words that reach it over ``state`` and shorter ones."""
        copy = self._state(self.length[state] + 1, dict(self.next[after]), self.link[after],
                           self.first[after])
        self.link[after] = copy
        while state != -1 and self.next[state].get(word) == after:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list, document) -> None:
        last = 0
        for word in words:
            after = self.next[last].get(word)
            if after is not None:
                last = (after if self.length[after] == self.length[last] + 1
                        else self._split(last, word, after))
                continue
            new, state = self._state(self.length[last] + 1, {}, 0, document), last
            while state != -1 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state != -1:
                after = self.next[state][word]
                self.link[new] = (after if self.length[after] == self.length[state] + 1
                                  else self._split(state, word, after))
            last = new

    def holders(self, words: list, size: int) -> list:
        """For each run of ``size`` words the earliest document that holds it, or None."""
        state, matched, out = 0, 0, []
        for place, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while self.length[self.link[state]] >= size if state else False:
                state = self.link[state]
                matched = self.length[state]
            if place >= size - 1:
                out.append(self.first[state] if matched >= size else None)
        return out


def earliest_holders(rows: list[dict], size: int) -> Iterator[list]:
    """For the passages of one anchor: of each of their windows the earliest document."""
    automaton = SuffixAutomaton()
    for row in sorted(rows, key=lambda r: r["first"]):
        words = row["content"].split(b" ")
        held = automaton.holders(words, size)
        if None in held and len(rows) > 1:
            automaton.add(words, row["first"])
        yield row, [row["first"] if h is None else h for h in held]


def word_tokens(column: pa.Array) -> Tokens:
    data, offsets = flat(column)
    starts, ends = word_spans(data, offsets)
    return Tokens(data, starts, ends, span_hashes(data, starts, ends),
                  np.searchsorted(starts, offsets))


def _one_blank(text: bytes) -> bytes:
    return b" ".join(text.split())


def repeated_windows(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``version`` and ``marks``: where an earlier document holds windows.

    A mark has the first word of a passage and a bit for each window from there.
    """
    args = (word_tokens, repeated_anchors(docs, word_tokens, size, ANCHOR_WORDS, True), size,
            ANCHOR_WORDS, _one_blank)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for group in by_anchor(batches):
            rows += [(r["content"], held) for r, held in earliest_holders(group, size)]
            if len(rows) > 10_000:
                yield _holder_batch(rows)
                rows = []
        if rows:
            yield _holder_batch(rows)

    holders = (passages(docs, *args).sortWithinPartitions("anchor")
               .mapInArrow(run, "key1 long, key2 long, holders array<long>"))
    bits = F.aggregate(F.reverse("holders"), F.lit(0), lambda mask, held: (
        mask * 2 + (held < F.col("doc_id")).cast("int")))  # at most 9 windows
    return (places(docs, *args).join(holders, ["key1", "key2"])
            .select("doc_id", "version", F.col("start").cast("int").alias("start"),
                    bits.alias("bits")).where("bits > 0")
            .groupBy("doc_id", "version")
            .agg(F.collect_list(F.struct("start", "bits")).alias("marks")))


def _holder_batch(rows: list[tuple]) -> pa.RecordBatch:
    contents, holders = zip(*rows)
    keys = content_keys(contents)
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(holders, pa.list_(pa.int64()))],
        ["key1", "key2", "holders"])


def _windows(marks: pa.ListScalar, size: int) -> np.ndarray:
    """Start and end of every marked window."""
    if not marks.is_valid:
        return np.zeros(0, np.int64)
    start, bits = (marks.values.field(k).to_numpy().astype(np.int64) for k in (0, 1))
    row, place = np.nonzero(bits[:, None] >> np.arange(size) & 1)
    return np.stack([start[row] + place, start[row] + place + size], axis=1).ravel()


def _kept_text(body: bytes, starts: np.ndarray, gone: np.ndarray, begin: int, end: int) -> bytes:
    """The text from ``begin`` to ``end`` without its words that are ``gone``.

    Each takes the white space after it along; all else stays as it is.
    """
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    cuts = np.append(starts, end)[edges].reshape(-1, 2).tolist()
    return b"".join(body[a:b] for a, b in zip([begin, *[c[1] for c in cuts]],
                                              [*[c[0] for c in cuts], end]))


def drop_repeated(docs: DataFrame, size: int = WINDOW_WORDS, keep_layout: bool = False) -> DataFrame:
    """The other columns of ``docs`` as ``row``, with ``n_words``, ``n_removed`` and ``kept`` text.

    Each word goes that lies in a window of ``size`` words which also starts in
    a document with a smaller id; windows are judged on the input.  Kept words
    are joined by one blank, or stand as in the text with ``keep_layout``.  A null text
    has no words.  Rows that share an id
    are one document to the others and are judged each by its own words; a row
    without an id neither loses words nor takes any from others.
    """
    known = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")
    marks = repeated_windows(known, size)
    rows = docs.select(F.struct(*others(docs)).alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.hash("text").alias("version"),
                       F.coalesce("text", F.lit("")).alias("text"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = word_tokens(batch.column("text"))
        body, out = tokens.data.tobytes(), []
        offsets = flat(batch.column("text"))[1]
        for k, marked in enumerate(batch.column("marks")):
            a, b = tokens.begins[k], tokens.begins[k + 1]
            gone = covered(_windows(marked, size), b - a)
            if keep_layout:
                kept = _kept_text(body, tokens.starts[a:b], gone, offsets[k], offsets[k + 1])
            else:
                kept = b" ".join([body[s:e] for s, e in zip(tokens.starts[a:b][~gone].tolist(),
                                                            tokens.ends[a:b][~gone].tolist())])
            out.append((int(b - a), int(gone.sum()), kept.decode()))
        return pa.RecordBatch.from_arrays(
            [batch.column("row"), *[pa.array(c, t) for c, t in
                                    zip(zip(*out), (pa.int64(), pa.int64(), pa.string()))]],
            ["row", "n_words", "n_removed", "kept"])

    joined = rows.join(marks, ["doc_id", "version"], "left").select("row", "text", "marks")
    kind = joined.schema["row"].dataType.simpleString()
    return map_slices(joined, run, f"row {kind}, n_words long, n_removed long, kept string")
