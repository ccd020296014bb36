"""Turns a table of documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written and read again before the next one.  All but the last return the
columns of ``docs``.  ``run`` applies the stages to the documents of a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.llm import language_id, line_dedup, minhash, packing, substring_dedup
from aerotally.llm.queries import MAX_SEQUENCE, tokenizer_file
from aerotally.session import checkpoint_root
from aerotally.sources.tables import read_table


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed.row``, with ``changed.kept`` as text."""
    columns = [F.col("kept").alias(c) if c == "text" else F.col("row").getField(c).alias(c)
               for c in docs.columns if c != "n_chars"]
    if "n_chars" in docs.columns:
        columns.insert(docs.columns.index("n_chars"), F.char_length("kept").cast(
            docs.schema["n_chars"].dataType).alias("n_chars"))
    return changed.select(*columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language cannot be told.

    Those without text or letters go too.  If no document has a label, there is
    nothing to tell languages by, and all documents stay.
    """
    model = language_id.fit(docs)
    return language_id.keep_accepted(docs, model) if model else docs


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps lines that many documents share in one of them; a null text becomes empty."""
    return _with_text(docs, line_dedup.drop_shared_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, and all without words."""
    return minhash.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that stand already in an earlier document out of the text.

    The rest of the text keeps its lines and blanks; a null text becomes empty.
    """
    return _with_text(docs, substring_dedup.drop_repeated(docs, keep_layout=True))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into training sequences: one row per piece, with its ids.

    An empty or null text is a piece too, of the end id alone.
    """
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 1, MAX_SEQUENCE,
                                  with_ids=True)


# Texts between stages are written in row groups of this size, as a task holds one in memory.
ROW_GROUP_BYTES = 16 << 20

STAGES = [
    ("language ID", identify_language),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the packed pieces."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
