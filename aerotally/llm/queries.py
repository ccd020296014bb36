"""The corpus operators applied to whole tables of a folder.

Each function takes a session and a folder and returns one row per document,
piece or neighbour, with digests in place of long texts and id lists.
"""

from __future__ import annotations

import hashlib
import os
import uuid


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.llm import (byte_bpe, collision_search, collocations, fingerprints, language_id,
                           line_dedup, minhash, packing, substring_dedup, suffix_dedup, token_files,
                           top_k, whitening)
from aerotally.session import checkpoint_root
from aerotally.sources.tables import read_table

MAX_SEQUENCE = 4096


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    Documents whose crc32 of the id is 2 modulo 4 are held out from learning.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token-id files and reads them back."""
    folder = f"{checkpoint_root(spark)}/token-ids-{uuid.uuid4().hex}"
    token_files.write(read_table(spark, data_dir, "documents"),
                      tokenizer_file("byte_bpe_50k.json"), folder)
    return token_files.read(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into sequences of 4096 tokens at most."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"),
                                  tokenizer_file("word_bpe_49k.json"), 1, MAX_SEQUENCE)


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike each document is to an edit of itself and to the next document.

    The edit replaces the last third of the text by the start of the next one.
    """
    docs = read_table(spark, data_dir, "documents")
    information = spark.sparkContext.broadcast(fingerprints.pair_information(docs))

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        def chain(text: str) -> np.ndarray:
            return fingerprints.bloom_chain(
                fingerprints.features(text.encode(), information.value))

        out, following = [], None
        for doc_id, text, after in rows:
            cut = len(text) // 3
            edited = text[:len(text) - cut] + after[:cut]
            own = chain(text) if following is None else following
            following, changed = chain(after), chain(edited)
            out.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(),
                        fingerprints.to_text(own), fingerprints.to_text(changed),
                        fingerprints.likeness(own, changed),
                        fingerprints.likeness(own, following)))
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                 "near_edited", "near_next"]
        kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    return fingerprints.map_with_next(
        docs, compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines each document loses because at least five documents share them."""
    return line_dedup.drop_shared_lines(read_table(spark, data_dir, "documents")).select(
        F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped",
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that have three quarters of their word shingles in common."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document loses because an earlier one has the same 13 in a row."""
    return substring_dedup.drop_repeated(read_table(spark, data_dir, "documents")).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "n_removed",
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes each document loses because a string of 200 bytes occurs again."""
    return suffix_dedup.drop_repeated(read_table(spark, data_dir, "documents")).select(
        F.col("row.doc_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth embedding."""
    return top_k.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 32 directions in which embeddings vary most.

    A component c counts as the whole number floor(64 * c) + 1000000.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c)
                      & (F.abs(c) != float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    rows = read_table(spark, data_dir, "embeddings").where(finite)
    return whitening.whiten(rows.select("vec_id", whole.alias("x")), 32)


def best_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 word pairs and triples of each language that belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest by cosine found for every fiftieth embedding."""
    return collision_search.nearest(read_table(spark, data_dir, "embeddings"),
                                    F.col("vec_id") % 50 == 0, 5)
