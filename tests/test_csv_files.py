"""CSV files on disk read the same as the delivered lines they were written from."""

import os
import tempfile

from pyspark.sql import functions as F

from aerotally.sources import csv_files, feeds, tables
from tests.helpers import bag


def _write_latest_files(spark, data_dir, folder):
    """Writes each file name's latest delivery as a CSV file, line feeds kept as delivered."""
    lines = tables.read_feed_lines(spark, data_dir)
    newest = lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    latest = lines.join(newest, ["file_name", "received_at"], "left_semi").dropDuplicates(
        ["file_name", "received_at", "line_no"])
    written = {}
    for row in latest.orderBy("file_name", "line_no").collect():
        written.setdefault((row.feed, row.file_name), []).append(row.line)
    paths = {}
    for (feed, name), texts in written.items():
        os.makedirs(os.path.join(folder, feed), exist_ok=True)
        path = os.path.join(folder, feed, name)
        with open(path, "w", encoding="utf-8", newline="") as handle:
            handle.write("\n".join(texts))
        paths.setdefault(feed, []).append(path)
    return paths


def test_csv_files_match_delivered_lines(spark, sf001):
    folder = tempfile.mkdtemp(prefix="aerotally-csv-")
    paths = _write_latest_files(spark, sf001, folder)
    expected = feeds.FeedLoad(tables.read_feed_lines(spark, sf001))
    from_files = csv_files.load_csv_files(spark, {f: os.path.join(folder, f) for f in paths})
    for feed in paths:
        assert bag(from_files.table(feed).collect()) == bag(expected.table(feed).collect())
    countries = csv_files.read_csv(spark, os.path.join(folder, "countries"), "countries")
    assert bag(countries.collect()) == bag(expected.table("countries").collect())
    rejected = sorted(os.path.basename(r.file_name) for r in from_files.rejected().collect())
    assert rejected == sorted(r.file_name for r in expected.rejected().collect())


def test_line_numbers_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="aerotally-csv-")
    path = os.path.join(folder, "big.csv")
    with open(path, "w") as handle:
        handle.write("\n".join(f"line {i}" for i in range(1, 20001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = csv_files.feed_lines_from_files(spark, path, "countries")
        rows = lines.select("line_no", "line").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20000
    assert all(r.line == f"line {r.line_no}" for r in rows)


def test_strict_read_raises_on_a_malformed_file(spark):
    import pytest

    folder = tempfile.mkdtemp(prefix="aerotally-csv-")
    header = "id,code,name,continent,wikipedia_link,keywords"
    # made-up files: one clean, one with a bad number
    with open(os.path.join(folder, "countries_good.csv"), "w") as handle:
        handle.write(header + '\n1,"AA","Alba","EU",,\n')
    with open(os.path.join(folder, "countries_bad.csv"), "w") as handle:
        handle.write(header + '\noops,"BB","Brava","EU",,\n')
    lenient = csv_files.read_csv(spark, folder, "countries").collect()
    assert [r.code for r in lenient] == ["AA"]
    with pytest.raises(csv_files.RejectedFiles, match="countries_bad.csv"):
        csv_files.read_csv(spark, folder, "countries", strict=True)


def test_equal_names_in_two_folders_are_two_files(spark, tmp_path):
    header = "id,code,name,continent,wikipedia_link,keywords"
    for k, modified in ((1, 1_000_000), (2, 1_000_000), (3, 2_000_000)):
        folder = tmp_path / f"d{k}"
        folder.mkdir()
        (folder / "part-00000.csv").write_text(f"{header}\n{k},C{k},,,,\n")
        os.utime(folder / "part-00000.csv", (modified, modified))
    paths = [str(tmp_path / f"d{k}") for k in (1, 2, 3)]
    assert sorted(r.id for r in csv_files.read_csv(spark, paths, "countries").collect()) == [1, 2, 3]
    newest = csv_files.read_csv(spark, paths[1:], "countries", latest_by_name=True)
    assert [r.id for r in newest.collect()] == [3]
