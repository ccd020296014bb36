"""The streaming queries and their sinks."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally import schemas
from aerotally.operators.ranking import extremes_rows
from aerotally.plans import models
from aerotally.sources import catalog, tables
from aerotally.sources.feeds import BLOCK_LINES, FeedLoad
from aerotally.session import checkpoint_root, warehouse_dir

STREAMS_FOLDER = "aerotally_streams"


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table folder read as a stream of its files, with its declared schema.

    The path is given as a pattern naming the table, which matches a table
    folder or a single-file table alike.
    """
    schema = {"airports": schemas.AIRPORTS, "runways": schemas.RUNWAYS,
              "countries": schemas.COUNTRIES, "feed_lines": schemas.FEED_LINES}[name]
    path = tables.table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def _key(*parts: str) -> str:
    return hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:16]


def stream_folders(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """(checkpoint folder, sink folder) of one job over one source into one warehouse.

    A sink belongs to its progress: another checkpoint folder starts both anew.
    """
    warehouse = warehouse_dir(spark).rstrip("/")
    key = f"{job}-{_key(job, source, warehouse, checkpoint_root(spark))}"
    return (f"{checkpoint_root(spark)}/{STREAMS_FOLDER}/{key}",
            f"{warehouse}/{STREAMS_FOLDER}/{key}")


def run_available(stream: DataFrame, checkpoint: str, output_mode: str,
                  handle_batch: Callable[[DataFrame, int], None]) -> None:
    """Processes everything available now, then stops; progress is checkpointed."""
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handle_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _snapshot_sink(folder: str, finish: Callable[[DataFrame], DataFrame]):
    """Complete-mode sink: each micro-batch holds the whole current result.

    A replayed batch adds a second identical attempt instead of overwriting
    anything, and readers open one complete attempt of the newest batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append_snapshot(finish(batch), folder, batch_id)

    return handle


def _append_snapshot(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Writes a snapshot to a folder of its own, then one row that declares it complete."""
    attempt = uuid.uuid4().hex
    rows.write.parquet(f"{folder}/snapshots/{attempt}")
    (rows.sparkSession.createDataFrame([(batch_id, attempt)], "batch long, attempt string")
     .coalesce(1).write.mode("append").parquet(f"{folder}/complete"))


def _read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_snapshot(spark: SparkSession, folder: str, schema,
                     before_batch: int | None = None) -> DataFrame:
    """The newest complete snapshot written by ``_snapshot_sink`` (or by
    ``_append_snapshot``), optionally the newest one written before ``before_batch``."""
    complete = _read_if_written(spark, f"{folder}/complete")
    if complete is not None and before_batch is not None:
        complete = complete.where(F.col("batch") < before_batch)
    newest = complete and complete.orderBy(F.desc("batch"), "attempt").first()
    if not newest:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{folder}/snapshots/{newest['attempt']}").select(
        *schema.fieldNames())


def _publish(spark: SparkSession, table: str, folder: str, schema) -> DataFrame:
    current = current_snapshot(spark, folder, schema)
    return catalog.publish_view(current, table)


def _counts_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None) -> DataFrame:
    airports = stream_table(spark, data_dir, "airports", files_per_batch)
    countries = tables.read_countries(spark, data_dir)
    return models.airport_counts(airports, countries)


def stream_airport_counts(spark: SparkSession, data_dir: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Airport count per country, kept current as airport rows stream in.

    State is one counter per (code, name); countries is a fixed table.
    """
    table = "stream_airport_counts"
    checkpoint, folder = stream_folders(spark, table, data_dir)
    run_available(_counts_stream(spark, data_dir, files_per_batch), checkpoint, "complete",
                  _snapshot_sink(folder, lambda batch: batch))
    return _publish(spark, table, folder, schemas.AIRPORT_COUNTS)


def stream_country_rankings(spark: SparkSession, data_dir: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Top 3 and bottom 10 countries, re-ranked from the current counts after
    every micro-batch; countries that left a band drop out."""
    table = "stream_country_rankings"
    checkpoint, folder = stream_folders(spark, table, data_dir)
    run_available(_counts_stream(spark, data_dir, files_per_batch), checkpoint, "complete",
                  _snapshot_sink(folder, models.rank_countries))
    return models.sort_rankings(_publish(spark, table, folder, schemas.COUNTRY_RANKINGS))


def stream_runway_extremes(spark: SparkSession, data_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Longest and shortest runway per country, kept current as runway rows stream in.

    Each micro-batch is summarized exactly as the batch job does it: runways
    reduced per airport ident first, so the join with the fixed located
    airports carries one row per ident and a hub's share of the batch is one
    partially aggregated row, then one state row per country (count and
    first runway both ways).  That state is merged with the previous batch's
    and appended under (batch, attempt); a replayed batch merges the same
    previous state again, and nothing is overwritten.
    """
    table = "stream_runway_extremes"
    checkpoint, folder = stream_folders(spark, table, data_dir)
    runways = stream_table(spark, data_dir, "runways", files_per_batch)
    located = models.located_airports(tables.read_airports(spark, data_dir),
                                      tables.read_countries(spark, data_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = models.country_extremes_state(batch, located)
        previous = current_snapshot(spark, folder, state.schema, before_batch=batch_id)
        merged = models.merge_extremes_state(state.unionByName(previous))
        _append_snapshot(merged, folder, batch_id)

    run_available(runways, checkpoint, "append", handle)
    # the state's columns, from the plan over an empty runways table (nothing runs)
    empty = spark.createDataFrame([], schemas.RUNWAYS)
    state_schema = models.country_extremes_state(empty, located).schema
    state = current_snapshot(spark, folder, state_schema)
    rows = extremes_rows(state, ["iso_country"], models.EXTREME_PAYLOAD, 2)
    current = catalog.publish_view(rows.select(*models.EXTREME_COLUMNS), table)
    return models.sort_extremes(current)


def stream_feed_ingest(spark: SparkSession, data_dir: str, feed: str = "airports",
                       block_lines: int = BLOCK_LINES,
                       files_per_batch: int | None = None) -> DataFrame:
    """Ingests one feed's deliveries as their lines stream in.

    Each micro-batch appends its lines to a landing folder (partitioned by
    file name), re-reads every landed line of the files it touched, and
    appends those files' new typed rows tagged with the batch as their
    version, plus one hidden marker row per file.  Readers take, per file,
    the rows of its newest version, so a re-sent file replaces its earlier
    rows, a file whose latest delivery is malformed shows nothing, and a
    delivery listed twice loads once, however the lines are split into
    batches.  Nothing is overwritten: a replayed batch appends a second,
    identical attempt, and readers use one attempt per version.
    """
    job = f"stream_feed_ingest_{feed}"
    checkpoint, folder = stream_folders(spark, job, data_dir)
    landing, typed = f"{folder}/landing", f"{folder}/typed"
    columns = schemas.FEED_COLUMNS[feed]
    lines = (stream_table(spark, data_dir, "feed_lines", files_per_batch)
             .where(F.col("feed") == feed))

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.mode("append").partitionBy("file_name").parquet(landing)
        touched = batch.select("file_name").distinct()
        if touched.isEmpty():
            return
        # a semi-join on the partition column: only the touched files' landing
        # partitions are read (dynamic partition pruning), however many there are;
        # lines landed twice by a replayed batch are copies and count once
        landed = (spark.read.parquet(landing)
                  .join(touched, "file_name", "left_semi")
                  .select(*schemas.column_names(schemas.FEED_LINE_COLUMNS)))
        load = FeedLoad(landed, block_lines)
        rows = load.table_with_file(feed).withColumn("_loaded", F.lit(True))
        # one hidden marker row per touched file, so a file whose latest
        # delivery loads no rows still gets a new, empty version
        marker = (load.status.where(F.col("latest"))
                  .select("file_name", F.lit(False).alias("_loaded")))
        for name, kind in columns:
            marker = marker.withColumn(name, F.lit(None).cast(kind))
        (rows.unionByName(marker)
         .withColumn("version", F.lit(batch_id).cast("bigint"))
         .withColumn("attempt", F.lit(attempt))
         .write.mode("append").partitionBy("file_name").parquet(typed))
        (spark.createDataFrame([(attempt,)], "attempt string").coalesce(1)
         .write.mode("append").parquet(f"{typed}_complete"))

    run_available(lines, checkpoint, "append", handle)
    return current_feed_rows(spark, typed, columns)


def current_feed_rows(spark: SparkSession, typed: str, columns) -> DataFrame:
    """Per file, the loaded rows of its newest version (one attempt of it)."""
    complete = _read_if_written(spark, f"{typed}_complete")
    if complete is None:
        return spark.createDataFrame([], schemas.FEED_SCHEMAS[next(
            feed for feed, cols in schemas.FEED_COLUMNS.items() if cols == columns)])
    written = spark.read.parquet(typed).join(complete, "attempt", "left_semi")
    newest = (written.groupBy("file_name")
              .agg(F.min(F.struct((-F.col("version")).alias("v"), F.col("attempt").alias("a")))
                   .alias("pick"))
              .select("file_name", (-F.col("pick.v")).alias("version"),
                      F.col("pick.a").alias("attempt")))
    current = written.join(newest, ["file_name", "version", "attempt"], "left_semi")
    return current.where(F.col("_loaded")).select(*schemas.column_names(columns))
