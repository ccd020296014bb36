"""Operational reports over the loaded tables and the delivered feeds.

``surface_mix`` shows, per country, how the free-text runway surface column
spreads over normalized surface classes and how much of it the accepted-values
check would reject.  ``delivery_latency`` shows, per feed and weekday run,
how many files arrived after the run their file name dates them for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally.functions.schedule import DAY_MICROS, HOUR_MICROS, next_weekday_run
from aerotally.plans.models import located_airports, measured_runways
from aerotally.sources.feeds import smallest_feed


def surface_class(surface: Column) -> Column:
    """Surface text trimmed of spaces and upper-cased; blank text is no class (null)."""
    return F.nullif(F.upper(F.trim(surface)), F.lit(""))


def surface_mix(runways: DataFrame, airports: DataFrame, countries: DataFrame,
                accepted: list[str]) -> DataFrame:
    """(country_code, country_name, surface_class, runway_count, rejected_count,
    spellings, share) over measured runways joined to airport and country.

    ``rejected_count`` counts rows whose raw surface is non-null and outside
    ``accepted`` (exact match, as the accepted-values check reads it);
    ``spellings`` is the number of distinct raw texts folded into the class;
    ``share`` is the class's part of the country's measured runways.

    Runways are first reduced to one row per (ident, raw surface) with a
    partial aggregation, so the join carries counts, not runway rows, and a hub
    with a huge share of all runways costs one counter per task.  Each matching
    airport and country row adds its ident's counts, exactly as the row join.
    """
    per_ident = (measured_runways(runways).where(F.col("airport_ident").isNotNull())
                 .groupBy("airport_ident", "surface")
                 .agg(F.count(F.lit(1)).alias("_n")))
    located = located_airports(airports, countries).select(
        "airport_code", "country_code", "country_name")
    joined = per_ident.join(located, per_ident["airport_ident"] == located["airport_code"],
                            "inner")
    rejected = F.col("surface").isNotNull() & ~F.col("surface").isin(accepted)
    mix = (joined.groupBy("country_code", "country_name",
                          surface_class(F.col("surface")).alias("surface_class"))
           .agg(F.sum("_n").cast("bigint").alias("runway_count"),
                F.sum(F.when(rejected, F.col("_n")).otherwise(0)).cast("bigint")
                .alias("rejected_count"),
                F.count_distinct("surface").cast("bigint").alias("spellings")))
    # One row per (country, class) here, so the country window is small.
    country = Window.partitionBy("country_code", "country_name")
    return mix.withColumn(
        "share", F.col("runway_count") / F.sum("runway_count").over(country))


def file_date(file_name: Column) -> Column:
    """The YYYYMMDD date in a ``FEED_YYYYMMDD_TOKEN.csv`` name; null when absent or invalid."""
    digits = F.regexp_extract(file_name, r"^[^_]+_([0-9]{8})_", 1)
    return F.try_to_date(digits, "yyyyMMdd")


def due_run(file_name: Column) -> Column:
    """The weekday run meant to load a file: the first run after the end of its dated day.

    Files land the evening of their date for the next morning's run; a file
    dated Friday, Saturday or Sunday is due at Monday's run.  Computed on
    microseconds since the epoch, so the session time zone plays no part.
    """
    day_after = (F.unix_date(file_date(file_name)).cast("bigint") + 1) * F.lit(DAY_MICROS)
    return next_weekday_run(F.timestamp_micros(day_after))


def delivery_latency(deliveries: DataFrame) -> DataFrame:
    """(feed, run_at, files, late_files, resent_files, max_hours_late) per feed and due run.

    ``deliveries`` holds one row per (file_name, received_at) with its feed.
    A file is late when its first delivery came after ``run_at``, the run its
    name dates it for; ``resent_files`` counts files delivered more than once;
    ``max_hours_late`` is the longest wait past ``run_at`` among late files
    (null when none is late).  Files whose name carries no valid date are
    kept, under a null ``run_at``.
    """
    per_file = deliveries.groupBy("file_name").agg(
        smallest_feed().alias("feed"),
        F.min("received_at").alias("first_at"),
        F.count(F.lit(1)).alias("_deliveries"))
    stamped = per_file.select(
        "feed", "_deliveries", due_run(F.col("file_name")).alias("run_at"),
        (F.unix_micros("first_at") - F.unix_micros(due_run(F.col("file_name"))))
        .alias("_late_micros"))
    late = F.col("_late_micros") > 0
    return (stamped.groupBy("feed", "run_at")
            .agg(F.count(F.lit(1)).cast("bigint").alias("files"),
                 F.count(F.when(late, True)).cast("bigint").alias("late_files"),
                 F.count(F.when(F.col("_deliveries") > 1, True)).cast("bigint")
                 .alias("resent_files"),
                 F.max(F.when(late, F.col("_late_micros") / F.lit(float(HOUR_MICROS))))
                 .alias("max_hours_late")))


def runway_coverage(runways: DataFrame, airports: DataFrame, countries: DataFrame) -> DataFrame:
    """Airports per country and type, and how many of them have a measured runway.

    An airport counts once however often it or its runways are listed.  Only an
    exact ident match ties a runway to an airport; one without ident is never
    measured.
    """
    measured = (runways.where("length_ft is not null").select(F.col("airport_ident").alias("ident"))
                .distinct().withColumn("measured", F.lit(True)).withColumn("spread", F.lit(0)))
    located = airports.select("id", "ident", F.col("type").alias("airport_type"), "iso_country").join(
        countries.select(F.col("code").alias("country_code"), F.col("name").alias("country_name")),
        F.col("iso_country") == F.col("country_code"))
    # airports without ident match nothing; the second key keeps them off one task
    located = located.withColumn("spread", F.when(F.col("ident").isNull(), F.hash("id")).otherwise(0))
    group = ["country_code", "country_name", "airport_type"]
    return (located.join(measured, ["ident", "spread"], "left").groupBy(*group, "id")
            .agg(F.coalesce(F.bool_or("measured"), F.lit(False)).alias("measured"))
            .groupBy(*group).agg(F.count("id").alias("airport_count"),
                                 F.count_if("measured").alias("measured_count")))


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Rows, nulls and distinct values of every column of ``table``.

    The table is read once; its values are counted per column with a partial
    aggregation, so a value on most rows is one counter per task.  -0 counts as 0.
    """
    def text(field) -> Column:
        value = F.col(f"`{field.name}`")
        if field.dataType.typeName() in ("float", "double"):
            value = value + F.lit(0).cast(field.dataType)
        return value.cast("string")

    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), text(f).alias("value"))
                      for f in table.schema])
    counted = (table.select(F.inline(cells)).groupBy("column_name", "value")
               .agg(F.count("*").alias("times")).groupBy("column_name")
               .agg(F.sum("times").alias("row_count"),
                    F.sum(F.when(F.col("value").isNull(), F.col("times"))).alias("null_count"),
                    F.count("value").alias("distinct_count")))
    declared = table.sparkSession.createDataFrame([(c,) for c in table.columns],
                                                  "column_name string")
    return declared.join(counted, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("row_count", "null_count", "distinct_count")])


def ranking_changes(prod: DataFrame, dev: DataFrame) -> DataFrame:
    """Countries that two stored rankings place differently, or that only one has."""
    key = ["country_code", "country_name"]
    p, d = (side.select(F.struct(*key).alias("country"), F.struct(
        F.col("airport_count").alias("count"), F.col("rank_category").alias("category"))
        .alias(name)) for side, name in ((prod, "prod"), (dev, "dev")))
    both = p.join(d, p["country"].eqNullSafe(d["country"]), "full")
    change = (F.when(F.col("prod").isNull(), "added").when(F.col("dev").isNull(), "removed")
              .otherwise("changed"))
    return both.where(~F.col("prod").eqNullSafe(F.col("dev"))).select(
        *[F.coalesce(p["country"], d["country"])[k].alias(k) for k in key], change.alias("change"),
        F.col("prod.count").alias("prod_count"), F.col("dev.count").alias("dev_count"),
        F.col("prod.category").alias("prod_category"), F.col("dev.category").alias("dev_category"))
