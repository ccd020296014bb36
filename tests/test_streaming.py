"""Streaming results equal the batch results, across micro-batches and restarts."""

import tempfile

import pytest
from pyspark.sql import functions as F

from aerotally import jobs, streaming
from aerotally.sources import tables
from tests.helpers import bag


@pytest.fixture(scope="module")
def split_tables(spark, sf0001):
    """The sample tables rewritten as folders of several files each."""
    folder = tempfile.mkdtemp(prefix="aerotally-stream-")
    for name in ("countries", "airports", "runways", "feed_lines"):
        df = tables.read_table(spark, sf0001, name)
        # random order and several files, so deliveries straddle micro-batches
        df.orderBy(F.rand(7)).repartition(4).write.parquet(tables.table_path(folder, name))
    return folder


@pytest.mark.parametrize("stream_job, batch_job", [
    (streaming.stream_airport_counts, jobs.airport_counts),
    (streaming.stream_country_rankings, jobs.country_rankings),
    (streaming.stream_runway_extremes, jobs.runway_extremes),
])
def test_stream_equals_batch(spark, split_tables, stream_job, batch_job):
    expected = bag(batch_job(spark, split_tables).collect())
    assert bag(stream_job(spark, split_tables, files_per_batch=1).collect()) == expected
    # a second run resumes from the checkpoint and changes nothing
    assert bag(stream_job(spark, split_tables, files_per_batch=1).collect()) == expected


def test_feed_stream_equals_batch_ingest(spark, split_tables):
    expected = bag(jobs.ingest_airports(spark, split_tables).collect())
    got = streaming.stream_feed_ingest(spark, split_tables, files_per_batch=1, block_lines=5)
    assert bag(got.collect()) == expected
    again = streaming.stream_feed_ingest(spark, split_tables, files_per_batch=1, block_lines=5)
    assert bag(again.collect()) == expected


def test_attempt_cut_short_is_not_read(spark, tmp_path):
    from aerotally.streaming import jobs as sinks

    whole = spark.range(3)
    sinks._append_snapshot(whole, str(tmp_path), 1)
    whole.limit(1).write.parquet(f"{tmp_path}/snapshots/0")  # data without its closing row
    assert bag(sinks.current_snapshot(spark, str(tmp_path), whole.schema).collect()) == [(0,), (1,), (2,)]


def test_sink_belongs_to_its_checkpoint_folder(spark, monkeypatch):
    from aerotally.streaming import jobs as sinks

    monkeypatch.setattr(sinks, "checkpoint_root", lambda _: "/one")
    one = sinks.stream_folders(spark, "job", "source")
    monkeypatch.setattr(sinks, "checkpoint_root", lambda _: "/two")
    two = sinks.stream_folders(spark, "job", "source")
    assert one[1] != two[1]
