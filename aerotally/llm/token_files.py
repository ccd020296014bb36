"""Documents as compressed token ids in files, readable one document at a time.

``write`` encodes documents and stores them in ascending ``doc_id`` order.  A
folder holds two Parquet tables:

* ``dictionary``: the zstandard dictionary, trained on id arrays, and its SHA-256;
* ``blocks``: for each run of documents their ids, token counts, the end of each
  document's own zstandard frame inside ``payload``, the tokens before the block
  in its shard, and the dictionary's SHA-256.

``read`` returns every document, ``read_documents`` only those asked for: it
opens the blocks that can hold them and decompresses nothing else.  Spark's
writer commits whole tasks, so a lost executor leaves no partial block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.llm.batches import id_text, map_slices, shared_file, slices
from aerotally.llm.token_cache import piece_encoder

# Documents and characters of each that train the dictionary, and its size.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 4000
DICTIONARY_BYTES = 64 << 10

LEVEL = 1
BLOCK_BYTES = 1 << 20

_BLOCK_SCHEMA = ("shard int, tokens_before long, tokens long, min_id long, max_id long, "
                 "doc_ids array<long>, counts array<long>, ends array<long>, "
                 "dictionary_sha256 string, payload binary")


def encode(docs: DataFrame, vocabulary_file: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit, then ``end_id``)."""
    vocabulary = shared_file(docs.sparkSession, vocabulary_file)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"),
             pa.array(encoded(batch.column("text"), vocabulary.value, end_id), pa.binary())],
            ["doc_id", "ids"])

    return map_slices(id_text(docs), run, "doc_id long, ids binary")


def encoded(texts: pa.Array, vocabulary: bytes, end_id: int) -> list[bytes]:
    ids, begins = piece_encoder(vocabulary, keeps_space=True).encode(texts)
    end, body = np.array([end_id], "<u4").tobytes(), ids.tobytes()
    return [body[4 * a:4 * b] + end for a, b in zip(begins[:-1].tolist(), begins[1:].tolist())]


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary for id arrays; too few samples serve as its raw content."""
    import zstandard

    if not any(samples):
        return b""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


@lru_cache(maxsize=2)
def _codec(dictionary: bytes):
    import zstandard

    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if shared:
        shared.precompute_compress(level=LEVEL)
    return (zstandard.ZstdCompressor(level=LEVEL, dict_data=shared) if not shared
            else zstandard.ZstdCompressor(dict_data=shared),
            zstandard.ZstdDecompressor(dict_data=shared))


def _block(shard: int, before: int, rows: list[tuple[int | None, int, bytes]],
           digest: str) -> pa.RecordBatch:
    ids, counts, frames = zip(*rows)
    known = [i for i in ids if i is not None]
    values = [shard, before, sum(counts), min(known, default=None), max(known, default=None),
              list(ids), list(counts), np.cumsum([len(f) for f in frames]).tolist(), digest,
              b"".join(frames)]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()),
             pa.list_(pa.int64()), pa.list_(pa.int64()), pa.string(), pa.binary()]
    names = [field.split()[0] for field in _BLOCK_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)


def write(docs: DataFrame, vocabulary_file: str, folder: str, end_id: int = 0) -> None:
    """Writes all documents to ``folder``, which must not hold such files yet.

    A null or empty text has only the end id.  Null ids come first; rows with
    equal ids are kept, in any order among themselves.
    """
    spark = docs.sparkSession
    vocabulary = shared_file(spark, vocabulary_file)
    # Ids below a threshold of their hash, so that few more than the sample are sorted.
    share = min(1.0, 2 * SAMPLE_DOCUMENTS / max(docs.count(), 1))
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 33)  # below 2**31
    sample = (docs.where(place < F.lit(int(share * 2**31)))
              .select("doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
              .orderBy(place, "text").limit(SAMPLE_DOCUMENTS))
    content = train_dictionary([row["ids"] for row in
                                encode(sample, vocabulary_file, end_id).collect()])
    digest = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(digest, bytearray(content))], "sha256 string, content binary") \
        .coalesce(1).write.parquet(f"{folder}/dictionary")
    dictionary = spark.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor, _ = _codec(dictionary.value)
        rows, size, before, shard = [], 0, 0, 0
        for batch in slices(batches):
            shard = batch.column("shard")[0].as_py()
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                   encoded(batch.column("text"), vocabulary.value, end_id)):
                frame = compressor.compress(ids)
                rows.append((doc_id, len(ids) // 4, frame))
                size += len(frame)
                if size >= BLOCK_BYTES:
                    yield _block(shard, before, rows, digest)
                    before += sum(count for _, count, _ in rows)
                    rows, size = [], 0
        if rows:
            yield _block(shard, before, rows, digest)

    ordered = (id_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .withColumn("shard", F.spark_partition_id()))
    ordered.mapInArrow(run, _BLOCK_SCHEMA).write.parquet(f"{folder}/blocks")


def _documents(blocks: DataFrame, folder: str, wanted: frozenset[int] | None) -> DataFrame:
    spark = blocks.sparkSession
    stored = spark.read.parquet(f"{folder}/dictionary").first()
    dictionary, digest = spark.sparkContext.broadcast(bytes(stored["content"])), stored["sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, decompressor = _codec(dictionary.value)
        for block in (row for batch in batches for row in
                      (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows))):
            if block["dictionary_sha256"] != digest:
                raise ValueError("a block was written with another dictionary")
            rows, start, at = [], block["start"], 0
            for doc_id, count, end in zip(block["doc_ids"], block["counts"], block["ends"]):
                if wanted is None or doc_id in wanted:
                    rows.append((doc_id, start, count,
                                 decompressor.decompress(block["payload"][at:end])))
                start, at = start + count, end
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def _placed_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks with ``start``, the tokens of all blocks before them."""
    blocks = spark.read.parquet(f"{folder}/blocks")
    shards = blocks.groupBy("shard").agg(F.sum("tokens").alias("shard_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("shard", F.coalesce(F.sum("shard_tokens").over(before),
                                              F.lit(0)).alias("base"))
    return (blocks.join(F.broadcast(bases), "shard")  # one row per shard
            .withColumn("start", F.col("base") + F.col("tokens_before")))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``."""
    return _documents(_placed_blocks(spark, folder), folder, None)


def read_documents(spark: SparkSession, folder: str, doc_ids: list[int]) -> DataFrame:
    """The same columns for a few documents, without decompressing any other."""
    wanted = F.array(*[F.lit(i).cast("long") for i in doc_ids])
    blocks = _placed_blocks(spark, folder).where(
        F.col("max_id").between(min(doc_ids), max(doc_ids))
        | F.col("min_id").between(min(doc_ids), max(doc_ids))
        | (F.col("min_id") < min(doc_ids)) & (F.col("max_id") > max(doc_ids)))
    return _documents(blocks.where(F.arrays_overlap("doc_ids", wanted)), folder,
                      frozenset(doc_ids))
