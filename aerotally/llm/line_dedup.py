"""Removes lines that many documents share, keeping each in one document.

Only DataFrame functions are used.  Lines are known by a hash of their key.
Occurrences are range-partitioned by hash and document, so a line that a third
of all documents share spreads over many partitions, and sorted by document and
position within them; the range a row falls in then serves as the salt of its
key.  The decisions come back as one compressed bitmap per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.batches import others
from aerotally.session import durable, shuffle_partitions

# Keys count from this length, and are removed from this many documents on.
MIN_CHARS = 40
MIN_DOCUMENTS = 5

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WORD_BITS = 63


def line_key(line: Column) -> Column:
    """The line without white space (blank, tab to carriage return) at its ends, A-Z folded."""
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\f\r")), _UPPER, _UPPER.lower())


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _bit(position: Column) -> Column:
    """A mask with the bit of a line's position in its word."""
    return F.call_function("shiftleft", F.lit(1).cast("long"),
                           F.pmod(position, F.lit(_WORD_BITS)).cast("int"))


def _identified(docs: DataFrame) -> DataFrame:
    """``row`` with all columns but the text, and what tells documents apart:
    ``doc`` (the id) and ``version`` (a hash of the text, for repeated ids)."""
    return docs.select(F.struct(*others(docs)).alias("row"), F.col("doc_id").cast("long").alias("doc"),
                       F.xxhash64("text").alias("version"), F.col("text").alias("body"))


def dropped_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                  min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc``, ``version`` and ``dropped``: a map from word number to a mask.

    Bit ``p % 63`` of word ``p / 63`` is set when line ``p`` goes; words and
    documents without such lines are absent.
    """
    lines = (_identified(docs).select("doc", "version", F.posexplode(text_lines(F.col("body")))
                                      .alias("position", "line"))
             .select("doc", "version", "position", line_key(F.col("line")).alias("key"))
             .where(F.char_length("key") >= min_chars)
             .select("doc", "version", "position", F.xxhash64("key").alias("h1"),
                     F.xxhash64(F.lit(1), F.reverse("key")).alias("h2")))
    parts = shuffle_partitions(docs.sparkSession)
    ranged = durable(
        lines.repartitionByRange(parts, "h1", "h2", F.desc_nulls_last("doc"), "version")
        .sortWithinPartitions("h1", "h2", F.desc_nulls_last("doc"), "version", "position")
        .withColumn("part", F.spark_partition_id()))
    firsts = (ranged.groupBy("h1", "h2", "part", "doc", "version").agg(F.lit(1).alias("one"))
              .groupBy("h1", "h2", "part").agg(F.count("*").alias("documents"),
                                               F.max("doc").alias("last_doc")))
    shared = (firsts.groupBy("h1", "h2").agg(F.sum("documents").alias("documents"),
                                             F.max("last_doc").alias("kept_doc"))
              .where(F.col("documents") >= min_documents).select("h1", "h2", "kept_doc"))
    decided = firsts.select("h1", "h2", "part").join(shared, ["h1", "h2"])
    word = F.floor(F.col("position") / _WORD_BITS).cast("int")
    return (ranged.join(decided, ["h1", "h2", "part"])
            .where(~F.col("doc").eqNullSafe(F.col("kept_doc")))
            .groupBy("doc", "version", word.alias("word")).agg(F.bit_or(_bit(F.col("position"))).alias("mask"))
            .groupBy("doc", "version")
            .agg(F.map_from_entries(F.collect_list(F.struct("word", "mask"))).alias("dropped")))


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS,
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The other columns of ``docs`` as ``row``, with ``n_lines``, ``n_dropped`` and ``kept`` text.

    A line whose key has ``min_chars`` characters and occurs in
    ``min_documents`` documents stays only in the document with the largest id.
    Rows with equal id and equal text count as one document and are treated
    alike; a null id is smaller than any other, and a key that only null ids
    hold stays.  A null text is one empty line.
    """
    bits = dropped_lines(docs, min_chars, min_documents).withColumnsRenamed(
        {"doc": "bits_doc", "version": "bits_version"})
    rows = _identified(docs)
    joined = rows.join(bits, F.col("doc").eqNullSafe(F.col("bits_doc"))
                       & (F.col("version") == F.col("bits_version")), "left")
    lines = text_lines(F.col("body"))

    def stays(line: Column, position: Column) -> Column:
        mask = F.coalesce(F.element_at("dropped", F.floor(position / _WORD_BITS).cast("int")),
                          F.lit(0).cast("long"))
        return mask.bitwiseAND(_bit(position)) == 0

    n_dropped = F.coalesce(F.aggregate(F.map_values("dropped"), F.lit(0).cast("long"),
                                       lambda total, m: total + F.bit_count(m)), F.lit(0))
    kept = F.when(F.col("dropped").isNull(), F.coalesce("body", F.lit(""))).otherwise(
        F.array_join(F.filter(lines, stays), "\n"))
    return joined.select("row", F.size(lines).cast("long").alias("n_lines"),
                         n_dropped.cast("long").alias("n_dropped"), kept.alias("kept"))
