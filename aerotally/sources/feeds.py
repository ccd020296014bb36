"""Delivered CSV feeds, read from their physical lines into typed tables.

Deliveries arrive as one row per physical line (``feed_lines``).  A delivery
is one ``(file_name, received_at)``; repeated rows of it count once, and per
file name only the latest delivery is loaded.  Line 1 is the header.  A line
ends without its carriage return, the header without its byte-order mark,
and empty lines are skipped.  A double-quoted field may run over several
lines, so records are rebuilt before they are split into fields.  A delivery
loads whole or not at all: a wrong header, a wrong field count or one bad
number rejects every row of it.

Scale: a single delivery may hold a large share of all lines, so no step
gathers a whole file into one task.  Lines are shuffled once, into blocks of a
few thousand consecutive lines; copies of a line (a delivery listed twice, or a
thousand times) collapse before that on every task.  Whether a line
continues a quoted field depends on the quote parity of everything before
it; each block contributes its parity and last record start to a tiny
per-delivery running window, which is joined back.  A record of one line passes
straight through, others are put together.  A misplaced quote can turn the rest
of a file into one record; its lines are judged one by one, and the text of a
record known to be faulty is not gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally import schemas
from aerotally.functions import csv_fields
from aerotally.session import durable

# Lines per block; a block is held as one row before its lines are told apart.
BLOCK_LINES = 1 << 12

# A record of more lines than this is faulty.
LONGEST_RECORD = 1_000_000

# Inside a quoted field: a quote that ends it, but neither a comma nor the line's end next.
BROKEN_FIELD = r'^[^"]*+(?:""[^"]*+)*+"[^",]'

BOM = "﻿"
DELIVERY = ["file_name", "received_at"]


def _clean_text(line: Column, line_no: Column) -> Column:
    no_cr = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    no_bom = F.when((line_no == 1) & no_cr.startswith(BOM),
                    no_cr.substr(F.lit(2), F.length(no_cr) - 1)).otherwise(no_cr)
    return no_bom


def _quote_parity(text: Column) -> Column:
    return ((F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))) % 2).cast("int")


def deliveries(feed_lines: DataFrame) -> DataFrame:
    """Every delivery: (file_name, received_at, feed), once each; the smallest
    feed name when a delivery's lines disagree."""
    return feed_lines.groupBy(*DELIVERY).agg(smallest_feed().alias("feed"))


def smallest_feed() -> Column:
    """The smallest ``feed`` of a group, as ``min`` would give it.

    ``min`` on a string can only be sort-aggregated, which sorts every line on
    every task; the set of feeds (one or a few names per group) is an object
    hash aggregation with map-side partial sets, and its minimum is the same.
    """
    return F.array_min(F.collect_set("feed"))


def _numbered_lines(feed_lines: DataFrame, block_lines: int) -> DataFrame:
    """Every line once, with its block ``_blk``; a block's lines are in one task.

    Lines without a key are left out here, not by each join that follows: with the
    same filter, everything that reads the lines shares one scan and one shuffle.
    """
    block = F.floor((F.col("line_no") - 1) / F.lit(block_lines)).cast("bigint")
    keyed = feed_lines.where(F.col("file_name").isNotNull() & F.col("received_at").isNotNull()
                             & block.isNotNull())
    blocks = keyed.groupBy(*DELIVERY, block.alias("_blk")).agg(
        F.collect_set(F.struct("line_no", "feed", "line")).alias("_lines"))
    return blocks.select(*DELIVERY, "_blk", F.inline("_lines")).select(
        *DELIVERY, "_blk", "feed", "line_no",
        _clean_text(F.col("line"), F.col("line_no")).alias("text"))


def records(feed_lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per CSV record of every delivery, the header included.

    Columns: file_name, received_at, feed, record_line (line number where the
    record starts; 1 is the header) and text (its lines joined by line feeds; null
    if a misplaced quote is sure to make the record faulty).
    """
    block = [*DELIVERY, "_blk"]
    by_line = Window.partitionBy(*block).orderBy("line_no")
    before = by_line.rowsBetween(Window.unboundedPreceding, -1)
    upto = by_line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = (_numbered_lines(feed_lines, block_lines)
             .withColumn("_q", _quote_parity(F.col("text")))
             .withColumn("_before", F.coalesce(F.sum("_q").over(before), F.lit(0)) % 2))

    # Per block: parity flip, and the last line that would start a record for
    # either parity on entry.  The running window over blocks picks the real
    # entry parity and carries the last record start into the next block.
    every = Window.partitionBy(*DELIVERY)
    earlier = every.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    summary = (lines.groupBy(*block)
               .agg((F.sum("_q") % 2).alias("_flip"),
                    F.max(F.when(F.col("_before") == 0, F.col("line_no"))).alias("_last_even"),
                    F.max(F.when(F.col("_before") == 1, F.col("line_no"))).alias("_last_odd"))
               .withColumn("_enter", F.coalesce(F.sum("_flip").over(earlier), F.lit(0)) % 2)
               .withColumn("_last_start", F.when(F.col("_enter") == 0, F.col("_last_even"))
                           .otherwise(F.col("_last_odd")))
               .select(*block, "_enter", F.max("_last_start").over(earlier).alias("_carry"),
                       # a file with an odd number of quotes never ends its last record
                       F.when(F.sum("_flip").over(every) % 2 == 1,
                              F.max("_last_start").over(every)).alias("_unended")))

    located = (lines.join(summary, block, "inner")
               .withColumn("_inside", (F.col("_enter") + F.col("_before")) % 2 == 1)
               .withColumn("_goes_on", (F.col("_enter") + F.col("_before") + F.col("_q")) % 2 == 1)
               .withColumn("_record", F.coalesce(
                   F.max(F.when(~F.col("_inside"), F.col("line_no"))).over(upto),
                   F.col("_carry"))))

    # Empty lines between records are skipped (one inside quotes is text).
    single = (located.where(~F.col("_inside") & ~F.col("_goes_on") & (F.col("text") != ""))
              .select(*DELIVERY, "feed", F.col("line_no").alias("record_line"), "text"))

    # The parts of longer records, one for each block they touch; then the records.
    faulty = ((F.col("_inside") & F.col("text").rlike(BROKEN_FIELD))
              | F.coalesce(F.col("_record") == F.col("_unended"), F.lit(False))
              | (F.col("line_no") - F.col("_record") >= LONGEST_RECORD))
    parts = located.where(F.col("_inside") | F.col("_goes_on")).withColumn("_faulty", faulty)
    for keys in (block, DELIVERY):
        parts = (parts.groupBy(*keys, "feed", "_record")
                 .agg(F.max("_faulty").alias("_faulty"), F.min("line_no").alias("line_no"),
                      F.array_sort(F.collect_list(F.when(~F.col("_faulty"), F.struct(
                          "line_no", "text")))).alias("_parts"))
                 .withColumn("text", F.when(~F.col("_faulty"), F.array_join(
                     F.transform("_parts", lambda p: p["text"]), "\n"))))
    return single.unionByName(parts.select(*DELIVERY, "feed", F.col("_record").alias("record_line"),
                                           "text"))


def _by_feed(expressions: dict[str, Column]) -> Column:
    chained = None
    for feed, expression in expressions.items():
        chained = (F.when(F.col("feed") == feed, expression) if chained is None
                   else chained.when(F.col("feed") == feed, expression))
    return chained.otherwise(F.lit(False))


def checked_records(feed_lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Records with their raw fields and whether they fit their feed's schema,
    written once to the checkpoint folder because every feed report and every
    typed table reads them."""
    text = F.col("text")
    fields = csv_fields.split_fields(text)
    recs = records(feed_lines, block_lines).withColumn("fields", fields)
    header = _by_feed({feed: csv_fields.header_matches(text, F.col("fields"),
                                                       schemas.column_names(cols))
                       for feed, cols in schemas.FEED_COLUMNS.items()})
    fits = _by_feed({feed: csv_fields.record_fits(text, F.col("fields"), cols)
                     for feed, cols in schemas.FEED_COLUMNS.items()})
    ok = F.when(F.col("record_line") == 1, header).otherwise(fits)
    return durable(recs.withColumn("ok", F.coalesce(ok, F.lit(False))))


def delivery_status(feed_lines: DataFrame, checked: DataFrame) -> DataFrame:
    """One row per delivery: header_ok, bad_records, loads and latest.

    ``latest`` marks the newest delivery of its file name; ``loads`` is a
    good header and no bad record.
    """
    status = checked.groupBy(*DELIVERY).agg(
        F.max(F.when(F.col("record_line") == 1, F.col("ok"))).alias("header_ok"),
        F.count_if((F.col("record_line") > 1) & ~F.col("ok")).cast("bigint").alias("bad_records"))
    every = deliveries(feed_lines)
    newest = Window.partitionBy("file_name")
    out = (every.join(status, DELIVERY, "left")
           .withColumn("header_ok", F.coalesce("header_ok", F.lit(False)))
           .withColumn("bad_records", F.coalesce("bad_records", F.lit(0)).cast("bigint"))
           .withColumn("loads", F.col("header_ok") & (F.col("bad_records") == 0))
           .withColumn("latest", F.col("received_at") == F.max("received_at").over(newest)))
    return out


def typed_rows(checked: DataFrame, status: DataFrame, feed: str,
               keep_file: bool = False) -> DataFrame:
    """Typed rows of one feed, from the latest delivery of every file name that loads."""
    columns = schemas.FEED_COLUMNS[feed]
    loaded = status.where(F.col("latest") & F.col("loads") & (F.col("feed") == feed)) \
        .select(*DELIVERY)
    rows = checked.where((F.col("feed") == feed) & (F.col("record_line") > 1))
    rows = rows.join(loaded, DELIVERY, "left_semi")
    extra = ["file_name"] if keep_file else []
    return rows.select(*extra, *csv_fields.typed_columns(F.col("fields"), columns))


def header_status(feed_lines: DataFrame) -> DataFrame:
    """(file_name, received_at, feed, header_ok) per delivery, judged by line 1 alone."""
    text = _clean_text(F.col("line"), F.col("line_no"))
    fields = csv_fields.split_fields(text)
    matches = _by_feed({feed: csv_fields.header_matches(text, fields, schemas.column_names(cols))
                        for feed, cols in schemas.FEED_COLUMNS.items()})
    headers = (feed_lines.where("line_no = 1").dropDuplicates(DELIVERY)
               .select(*DELIVERY, matches.alias("header_ok")))
    return deliveries(feed_lines).join(headers, DELIVERY, "left").select(
        *DELIVERY, "feed", F.coalesce("header_ok", F.lit(False)).alias("header_ok"))


def record_faults(fields: Column, text: Column, columns: list[tuple[str, str]]) -> Column:
    """Why a record does not fit: an array of (problem, column_name, value)."""
    def fault(problem: str, name: Column, value: Column) -> Column:
        return F.struct(F.lit(problem).alias("problem"), name.cast("string").alias("column_name"),
                        value.cast("string").alias("value"))

    numbers = [F.when(~csv_fields.valid_number(F.get(fields, i), kind),
                      fault("bad_number", F.lit(name), F.get(fields, i)))
               for i, (name, kind) in enumerate(columns) if kind != "string"]
    shaped = csv_fields.well_formed(text, fields) & (F.size(fields) == len(columns))
    return F.when(shaped, F.array_compact(F.array(*numbers))).otherwise(
        F.array(fault("field_count", F.lit(None), F.lit(None))))


class FeedLoad:
    """Everything one pass over ``feed_lines`` yields: checked records,
    per-delivery status and the typed table of each feed."""

    def __init__(self, feed_lines: DataFrame, block_lines: int = BLOCK_LINES):
        self.feed_lines = feed_lines
        self.checked = checked_records(feed_lines, block_lines)
        # one small row per delivery, read by every table and report below
        self.status = durable(delivery_status(feed_lines, self.checked))

    def table(self, feed: str) -> DataFrame:
        return typed_rows(self.checked, self.status, feed)

    def table_with_file(self, feed: str) -> DataFrame:
        """The typed rows with the file name they came from."""
        return typed_rows(self.checked, self.status, feed, keep_file=True)

    def _rows_of(self, feed: str, deliveries: DataFrame) -> DataFrame:
        """Typed sound records of some deliveries, with file_name, received_at and record_line."""
        rows = self.checked.where((F.col("feed") == feed) & (F.col("record_line") > 1) & F.col("ok"))
        return (rows.join(deliveries.select(*DELIVERY), DELIVERY, "left_semi")
                .select(*DELIVERY, "record_line",
                        *csv_fields.typed_columns(F.col("fields"), schemas.FEED_COLUMNS[feed])))

    def delivered_rows(self, feed: str, latest_only: bool = False) -> DataFrame:
        """Typed rows of every delivery that loads, superseded ones too unless
        ``latest_only``, with file_name, received_at and record_line."""
        return self._rows_of(feed, self.status.where(
            F.col("loads") & (F.col("latest") if latest_only else F.lit(True))))

    def salvaged_rows(self, feed: str) -> DataFrame:
        """The sound records of files that are rejected although their header is right."""
        rows = self._rows_of(feed, self.status.where("latest and header_ok and not loads"))
        return rows.select(*schemas.column_names(schemas.FEED_COLUMNS[feed]))

    def delivered_files(self) -> DataFrame:
        """Every delivery with its feed, whether it loads, and its number of records."""
        rows = self.checked.groupBy(*DELIVERY).agg(
            F.count_if(F.col("record_line") > 1).alias("rows"))
        return self.status.join(rows, DELIVERY, "left").select(
            *DELIVERY, "feed", "loads", F.coalesce("rows", F.lit(0)).alias("rows"))

    def faults(self) -> DataFrame:
        """Each faulty record and field of the latest deliveries, for their senders to mend."""
        latest = self.status.where("latest and bad_records > 0").select(*DELIVERY)
        bad = self.checked.where("record_line > 1 and not ok").join(latest, DELIVERY, "left_semi")
        found = None
        for feed, columns in schemas.FEED_COLUMNS.items():
            part = bad.where(F.col("feed") == feed).select(
                "file_name", "feed", "received_at", F.col("record_line").cast("int").alias("line_no"),
                F.inline(record_faults(F.col("fields"), F.col("text"), columns)))
            found = part if found is None else found.unionByName(part)
        return found

    def rejected(self) -> DataFrame:
        """Latest deliveries that do not load, with the reason."""
        return (self.status.where(F.col("latest") & ~F.col("loads"))
                .select("file_name", "feed", "received_at",
                        (~F.col("header_ok")).alias("bad_header"), "bad_records"))

    def summary(self) -> DataFrame:
        """Per feed: files loaded, files rejected and typed rows loaded."""
        latest = self.status.where(F.col("latest"))
        files = latest.groupBy("feed").agg(
            F.count_if(F.col("loads")).cast("bigint").alias("files_loaded"),
            F.count_if(~F.col("loads")).cast("bigint").alias("files_rejected"))
        loaded = latest.where(F.col("loads")).select(*DELIVERY)
        rows = (self.checked.where(F.col("record_line") > 1)
                .join(loaded, DELIVERY, "left_semi")
                .groupBy("feed").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))
        return (files.join(rows, "feed", "left")
                .select("feed", "files_loaded", "files_rejected",
                        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
