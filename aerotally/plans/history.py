"""What past deliveries said: airport versions over time, and the rankings each run had.

Both read every delivery that loads, superseded ones included, from one
:class:`~aerotally.sources.feeds.FeedLoad`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally import schemas
from aerotally.functions.labels import band_label
from aerotally.functions.schedule import DAY_MICROS, next_weekday_run
from aerotally.sources.feeds import DELIVERY, FeedLoad


def airport_versions(load: FeedLoad) -> DataFrame:
    """Each version of an airport record, with the time from and to which it was current.

    A record takes effect when its file is received.  One that changes nothing
    starts no version; of several received at once the last counts, by file
    name, then by place in the file.  An id missing from later files stays.
    """
    columns = schemas.column_names(schemas.AIRPORT_COLUMNS)
    record = F.struct(*columns)
    received = (load.delivered_rows("airports").where("id is not null")
                .groupBy("id", "received_at")
                .agg(F.max_by(record, F.struct("file_name", "record_line")).alias("record")))
    by_time = Window.partitionBy("id").orderBy("received_at")
    return (received.withColumn("earlier", F.lag("record").over(by_time))
            .where(~F.col("record").eqNullSafe(F.col("earlier")))
            .withColumn("valid_to", F.lead("received_at").over(by_time))
            .select("record.*", F.col("received_at").alias("valid_from"), "valid_to"))


def rankings_by_run(load: FeedLoad, countries: DataFrame, top: int = 3,
                    bottom: int = 10) -> DataFrame:
    """The country rankings as each weekday run would have given them.

    A run knows the newest delivery of every file received by then; a malformed
    one leaves its file without rows.  Airports are counted per delivery and
    country first, so only counts are repeated for the runs that a delivery
    was current in.
    """
    sent = load.status.where("feed = 'airports'")
    last_run = sent.agg(F.max(F.unix_micros(next_weekday_run(F.col("received_at"))))).first()[0]
    following = F.lead("received_at").over(Window.partitionBy("file_name").orderBy("received_at"))
    first = F.unix_micros(next_weekday_run(F.col("received_at")))
    last = F.least(F.lit(last_run), F.unix_micros("following") - 1)
    day = F.timestamp_micros("day")
    runs = (sent.withColumn("following", following).where("loads").where(first <= last)
            .select(*DELIVERY, F.explode(F.sequence(first, last, F.lit(DAY_MICROS))).alias("day"))
            .where(next_weekday_run(day) == day).select(*DELIVERY, day.alias("run_at")))
    delivered = (load.delivered_rows("airports").where("iso_country is not null")
                 .groupBy(*DELIVERY, "iso_country").agg(F.count("ident").alias("idents")))
    per_run = (delivered.join(runs, DELIVERY).groupBy("run_at", "iso_country")
               .agg(F.sum("idents").alias("idents")))
    named = countries.select(F.col("code").alias("country_code"), F.col("name").alias("country_name"))
    counts = (per_run.join(named, F.col("iso_country") == F.col("country_code"))
              .groupBy("run_at", "country_code", "country_name")
              .agg(F.sum("idents").alias("airport_count")))
    run = Window.partitionBy("run_at")  # one row per country
    label = band_label(F.rank().over(run.orderBy(F.desc("airport_count"))),
                       F.rank().over(run.orderBy("airport_count")), top, bottom)
    return counts.withColumn("rank_category", label).where("rank_category is not null")
