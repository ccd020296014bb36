"""Helpers shared by the operators that work on Arrow batches inside tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Text handled at once inside a task; a longer text is handled alone.
SLICE_BYTES = 4 << 20

# Largest file (vocabulary) that is sent to every executor.
MAX_FILE_BYTES = 64 << 20


def share_package(spark: SparkSession) -> None:
    """Lets Python workers import this package from where the driver did."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(
            [path for path in paths if path] + [root])


def id_text(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id`` and ``text`` (null as empty) alone, so other columns cannot clash."""
    share_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"), *more)


def others(docs: DataFrame, column: str = "text") -> list[Column]:
    """All columns but ``column``, which is passed on by itself."""
    return [docs[f"`{name}`"] for name in docs.columns if name != column]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into row ranges whose ``column`` holds about ``max_bytes`` at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = pc.cumulative_sum(
            pc.fill_null(pc.binary_length(batch.column(column)), 0).cast("int64")).to_numpy()
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(ends.searchsorted(before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_slices(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch],
               schema: str | StructType, column: str = "text", max_bytes: int = SLICE_BYTES) -> DataFrame:
    """Applies ``function`` to slices of each partition; tasks hold one slice at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column, max_bytes):
            yield function(part)

    share_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def shared_file(spark: SparkSession, path: str):
    """A vocabulary file's bytes as a broadcast, refused above ``MAX_FILE_BYTES``."""
    with open(path, "rb") as source:
        data = source.read(MAX_FILE_BYTES + 1)
    if len(data) > MAX_FILE_BYTES:
        raise ValueError(f"{path} has more than {MAX_FILE_BYTES} bytes")
    return spark.sparkContext.broadcast(data)
