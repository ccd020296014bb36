"""The weekday refresh without reading a delivery twice.

Each call reads the deliveries received since the last finished run, stores their
typed rows, and then finishes the runs they belong to one by one:

* ``<feed>_deliveries`` holds the typed rows of every delivery that loads, in one
  partition per call.  Nothing in it is replaced or deleted.
* ``deliveries`` lists every delivery, its run, and the partition with its rows.
* ``finished_deliveries`` is a view of those up to the last finished run.  Replacing
  this view is the only step that finishes a run.
* ``countries``, ``airports`` and ``runways`` are views of the rows that count: those
  of the latest finished delivery of each file name, if it loads.

So all three tables change at the same moment, a re-sent file replaces its own rows
alone, and a call that stops anywhere leaves the tables as after the last finished
run.  The next call starts from there; partitions that ``deliveries`` does not name
are never read.  ``country_rankings`` and ``runway_extremes`` are rebuilt after the
last run; ``results`` remembers which run they show.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally import schemas
from aerotally.functions.schedule import next_weekday_run
from aerotally.plans import refresh as whole
from aerotally.sources import catalog
from aerotally.sources.feeds import FeedLoad

CURRENT_ROWS = """
SELECT {columns} FROM {rows} AS r LEFT SEMI JOIN (
  SELECT part, file_name, max(received_at) OVER (PARTITION BY file_name) AS latest,
         received_at, loads
  FROM {finished}
) AS f ON f.loads AND f.received_at = f.latest AND f.part = r.part
      AND f.file_name = r.file_name AND f.received_at = r.received_at
"""


def _finish(spark: SparkSession, namespace: str, run_micros: int) -> None:
    """Makes the run at ``run_micros`` the last finished one."""
    deliveries = catalog.full_name(spark, "deliveries", namespace)
    catalog.publish_stored_view(
        spark, "finished_deliveries",
        f"SELECT * FROM {deliveries} WHERE run_at <= timestamp_micros({run_micros})", namespace)


def _runs(deliveries: DataFrame) -> list[int]:
    """Times of the runs that deliveries belong to, in order, as microseconds."""
    return sorted(r[0] for r in deliveries.select(F.unix_micros("run_at")).distinct().collect())


def last_finished_run(spark: SparkSession, namespace: str) -> int:
    """Time of the last finished run in microseconds, before all deliveries if there is none."""
    if not catalog.table_exists(spark, "finished_deliveries", namespace):
        return 0
    finished = catalog.read_table(spark, "finished_deliveries", namespace)
    return finished.agg(F.unix_micros(F.max("run_at"))).first()[0] or 0


def _store_rows(load: FeedLoad, feed: str, part: str, namespace: str) -> None:
    """Adds the typed rows of one call as a partition."""
    spark = load.status.sparkSession
    name = f"{feed}_deliveries"
    table = catalog.full_name(spark, name, namespace)
    location = catalog.write_version(load.delivered_rows(feed), name, namespace)
    if not catalog.table_exists(spark, name, namespace):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                            for f in load.delivered_rows(feed).schema)
        root = catalog.new_version_path(spark, name, namespace)
        spark.sql(f"CREATE TABLE {table} ({columns}, part string) USING parquet "
                  f"PARTITIONED BY (part) LOCATION '{root}'")
    spark.sql(f"ALTER TABLE {table} ADD PARTITION (part = '{part}') LOCATION '{location}'")


def stage(spark: SparkSession, feed_lines: DataFrame, namespace: str) -> list[int]:
    """Reads the deliveries of unfinished runs and stores their rows; returns these runs."""
    done = last_finished_run(spark, namespace)
    new_lines = feed_lines.where(F.col("received_at") > F.timestamp_micros(F.lit(done)))
    known = (catalog.read_table(spark, "finished_deliveries", namespace)
             if catalog.table_exists(spark, "finished_deliveries", namespace) else None)
    if new_lines.isEmpty() and known is not None:
        return []
    load, part = FeedLoad(new_lines), uuid.uuid4().hex
    whole.run_concurrently([lambda feed=feed: _store_rows(load, feed, part, namespace)
                            for feed in whole.INPUT_TABLES])
    staged = load.delivered_files().select(
        next_weekday_run(F.col("received_at")).alias("run_at"), "*", F.lit(part).alias("part"))
    new_runs = _runs(staged)
    catalog.publish_table(staged if known is None else known.unionByName(staged),
                          "deliveries", namespace)
    return new_runs


def _publish_inputs(spark: SparkSession, namespace: str) -> None:
    for feed in whole.INPUT_TABLES:
        columns = ", ".join(f"r.`{c}`" for c in schemas.column_names(schemas.FEED_COLUMNS[feed]))
        catalog.publish_stored_view(spark, feed, CURRENT_ROWS.format(
            columns=columns, rows=catalog.full_name(spark, f"{feed}_deliveries", namespace),
            finished=catalog.full_name(spark, "finished_deliveries", namespace)), namespace)


def update_results(spark: SparkSession, namespace: str) -> None:
    """Rebuilds the two results unless they show the last finished run."""
    done = last_finished_run(spark, namespace)
    if catalog.table_exists(spark, "results", namespace):
        if catalog.read_table(spark, "results", namespace).first()[0] == done:
            return
    whole.run_concurrently([lambda: whole.build_country_rankings(spark, namespace),
                            lambda: whole.build_runway_extremes(spark, namespace)])
    catalog.publish_stored_view(spark, "results", f"SELECT {done}L AS run_micros", namespace)


def refresh(spark: SparkSession, feed_lines: DataFrame, namespace: str) -> DataFrame:
    """Finishes every run that has deliveries and returns all finished runs.

    One row per run and feed with a delivery in that run: ``run_at``, ``feed``,
    ``new_deliveries`` and ``table_rows``, the rows of the feed's table after the run.
    Deliveries are expected to show up by the run that follows their arrival.
    """
    catalog.ensure_namespace(spark, namespace)
    runs = stage(spark, feed_lines, namespace)
    if not catalog.table_exists(spark, "finished_deliveries", namespace):
        _finish(spark, namespace, 0)
    _publish_inputs(spark, namespace)
    for run in runs:
        _finish(spark, namespace, run)
    update_results(spark, namespace)
    return finished_runs(catalog.read_table(spark, "finished_deliveries", namespace))


def finished_runs(deliveries: DataFrame) -> DataFrame:
    """What each run did to the tables, from the list of deliveries alone.

    A delivery adds its rows and takes away those of the delivery it supersedes.
    """
    held = F.when(F.col("loads"), F.col("rows")).otherwise(0)
    earlier = F.lag(F.struct("feed", held.alias("rows"))).over(
        Window.partitionBy("file_name").orderBy("received_at"))
    changes = deliveries.withColumn("earlier", earlier).select("run_at", F.inline(F.array(
        F.struct(F.col("feed"), held.alias("change"), F.lit(1).alias("delivered")),
        F.struct(F.col("earlier.feed").alias("feed"), (-F.col("earlier.rows")).alias("change"),
                 F.lit(0).alias("delivered")))))
    so_far = Window.partitionBy("feed").orderBy("run_at")
    return (changes.where("feed is not null").groupBy("run_at", "feed")
            .agg(F.sum("delivered").cast("bigint").alias("new_deliveries"),
                 F.sum("change").alias("change"))
            .withColumn("table_rows", F.sum("change").over(so_far).cast("bigint"))
            .where("new_deliveries > 0")
            .select("run_at", "feed", "new_deliveries", "table_rows"))


def take_back_last_run(spark: SparkSession, feed_lines: DataFrame, namespace: str) -> DataFrame:
    """Returns all five tables to what the deliveries before the latest run give.

    The latest run is that of the newest delivery in ``feed_lines``, so calling this
    again takes back nothing more.  ``refresh`` loads the run again.  Returns
    ``table_name``, ``rows_before`` and ``rows_after``.
    """
    def counted(name: str) -> DataFrame:
        return whole.table_row_counts(spark, [namespace]).select(
            "table_name", F.col("row_count").alias(name))

    before = spark.createDataFrame(counted("rows_before").collect(),
                                   "table_name string, rows_before bigint")
    last = feed_lines.agg(F.unix_micros(next_weekday_run(F.max("received_at")))).first()[0]
    if last is not None:
        _finish(spark, namespace, last - 1)
        update_results(spark, namespace)
    return before.join(counted("rows_after"), "table_name")
