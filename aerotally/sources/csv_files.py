"""Delivered CSV files on storage, read with the same strict rules as
delivered lines (``aerotally.sources.feeds``).

Files are read as text lines, split by split, so one large file is spread
over many tasks.  Each line's number within its file comes from
per-split offsets: lines keep their order inside a split, the rows of every
(file, split) are counted, and a small running sum over the splits of each
file gives the first line number of every split.  A file is known by
its full path, so equal names in different folders are different files; with
``latest_by_name`` the newest of them replaces the others.  The modification time
stands for the arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.session import durable
from aerotally.sources.feeds import BLOCK_LINES, FeedLoad


def feed_lines_from_files(spark: SparkSession, paths: list[str] | str, feed: str,
                          latest_by_name: bool = False) -> DataFrame:
    """One row per physical line of the CSV files at ``paths``:
    (file_name, feed, received_at, line_no, line), the shape of delivered lines."""
    path = F.col("_metadata.file_path")
    raw = (spark.read.option("lineSep", "\n").text(paths)
           .select((F.element_at(F.split(path, "/"), -1) if latest_by_name else path)
                   .alias("file_name"),
                   F.col("_metadata.file_modification_time").alias("received_at"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_pos"),
                   F.col("value").alias("line")))
    # the positions must not change between the counts and the numbering
    raw = durable(raw)
    earlier = (Window.partitionBy("file_name", "received_at").orderBy("_split")
               .rowsBetween(Window.unboundedPreceding, -1))
    splits = (raw.groupBy("file_name", "received_at", "_split")
              .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    numbered = raw.join(splits, ["file_name", "received_at", "_split"], "inner")
    return numbered.select(
        "file_name", F.lit(feed).alias("feed"), "received_at",
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line")


class RejectedFiles(ValueError):
    """Raised by a strict read when some files do not load."""


def read_csv(spark: SparkSession, paths: list[str] | str, feed: str,
             block_lines: int = BLOCK_LINES, strict: bool = False,
             latest_by_name: bool = False) -> DataFrame:
    """Typed rows of one feed from CSV files; a malformed file loads nothing.

    The header must list the feed's declared columns in order (each
    optionally double-quoted), every record must have the declared field
    count, and every number must be bare and in range.  With ``strict`` a
    malformed file raises ``RejectedFiles`` (naming up to ten of them)
    instead of being skipped.
    """
    load = FeedLoad(feed_lines_from_files(spark, paths, feed, latest_by_name), block_lines)
    if strict:
        rejected = [r.file_name for r in load.rejected().select("file_name").limit(10).collect()]
        if rejected:
            raise RejectedFiles(f"{feed} files that do not load: {', '.join(sorted(rejected))}")
    return load.table(feed)


def load_csv_files(spark: SparkSession, paths_by_feed: dict[str, list[str] | str],
                   block_lines: int = BLOCK_LINES, latest_by_name: bool = False) -> FeedLoad:
    """Every feed's files read at once, for the refresh and the reject report."""
    lines = None
    for feed, paths in paths_by_feed.items():
        part = feed_lines_from_files(spark, paths, feed, latest_by_name)
        lines = part if lines is None else lines.unionByName(part)
    return FeedLoad(lines, block_lines)
