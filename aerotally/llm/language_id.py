"""Language identification by compression.

A text is compressed with one zstandard dictionary per language, whose raw
content is sample text of that language; the language whose dictionary gives
the smallest output wins.  The prediction is doubtful, and rejected, when the
runner-up is nearly as small.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.batches import id_text, map_slices

UNDETERMINED = "und"

# Sample of labelled text: per language, one document from each of
# SAMPLE_BUCKETS hash buckets, SAMPLE_CHARS characters of it at most.
SAMPLE_BUCKETS = 256
SAMPLE_CHARS = 1000

# zstandard level; every text is compressed once per language.
LEVEL = 3

# A text is compressed in blocks of this many bytes, so that the dictionary
# keeps its weight in long texts.
BLOCK_BYTES = 4000

# A prediction is rejected when the runner-up needs less than this share more.
MIN_MARGIN = 0.002

# Digits, punctuation and control characters say nothing about the language.
_IGNORED = bytes(c for c in range(128) if not chr(c).isalpha() and chr(c) != " ")


def letters(text: str) -> bytes:
    """Lower-case text without ASCII characters other than letters and spaces."""
    return text.lower().encode().translate(None, _IGNORED)


def fit(labelled: DataFrame, buckets: int = SAMPLE_BUCKETS,
        chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Dictionary content per language from rows with ``doc_id``, ``text``, ``lang``.

    Uses a bounded sample (``buckets`` documents per language, ``chars``
    characters of each), chosen by a hash of the id, so that its size does not
    depend on the input.  Rows without text or language teach nothing; of rows
    with equal ids the smaller text counts.
    """
    order = F.xxhash64(F.col("doc_id"))
    sample = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .groupBy("lang", F.pmod(order, F.lit(buckets)).alias("bucket"))
              .agg(F.min(F.struct(order.alias("order"),
                                  F.substring("text", 1, chars).alias("text"))).alias("pick"))
              .orderBy("lang", "bucket"))
    content: dict[str, list[str]] = {}
    for row in sample.toLocalIterator():
        content.setdefault(row["lang"], []).append(row["pick"]["text"])
    return {lang: letters(" ".join(texts)) for lang, texts in content.items()}


@lru_cache(maxsize=2)
def _compressors(model: tuple[tuple[str, bytes], ...], level: int) -> list:
    import zstandard

    out = []
    for lang, content in model:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=level)
        out.append((lang, zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False)))
    return out


def judge(text: str, compressors: list) -> tuple[str, float]:
    """The language of ``text`` and the margin to the runner-up, from 0 to 1.

    Texts without a letter, and every text when no language was learned, are
    undetermined with margin 0.  Equal sizes go to the first language by name.
    """
    if not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    data = letters(text)
    blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    sizes = sorted((sum(len(c.compress(block)) for block in blocks), lang)
                   for lang, c in compressors)
    if len(sizes) == 1:
        return sizes[0][1], 1.0
    return sizes[0][1], 1.0 - sizes[0][0] / sizes[1][0]


def _accepted(lang: str, score: float, min_margin: float) -> bool:
    return lang != UNDETERMINED and score >= min_margin


def identify(docs: DataFrame, model: dict[str, bytes], min_margin: float = MIN_MARGIN,
             level: int = LEVEL) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` for every document.

    ``score`` is the share by which the runner-up's output is larger.  A
    document is accepted when it has a language and ``score`` is at least
    ``min_margin``.  Null, empty and letterless texts are ``und``, score 0, not
    accepted.  Whole texts are compressed; only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted(model.items())))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        compressors = _compressors(shared.value, level)
        found = [judge(text, compressors) for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([lang for lang, _ in found], pa.string()),
             pa.array([score for _, score in found], pa.float64()),
             pa.array([_accepted(*one, min_margin) for one in found], pa.bool_())],
            ["doc_id", "lang_pred", "score", "accepted"])

    return map_slices(id_text(docs), run,
                      "doc_id long, lang_pred string, score double, accepted boolean")


def keep_accepted(docs: DataFrame, model: dict[str, bytes], min_margin: float = MIN_MARGIN,
                  level: int = LEVEL) -> DataFrame:
    """The rows of ``docs`` that :func:`identify` accepts, each judged by its own text."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted(model.items())))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        compressors = _compressors(shared.value, level)
        return batch.filter(pa.array(
            [_accepted(*judge(text or "", compressors), min_margin)
             for text in batch.column("text").to_pylist()], pa.bool_()))

    return map_slices(docs, run, docs.schema)
