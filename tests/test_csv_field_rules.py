"""Splitting records and checking their numbers, with fields at the edges."""

import pytest
from pyspark.sql import functions as F

from aerotally.functions import csv_fields


@pytest.mark.parametrize("text, fields", [
    (",a,b", ["", "a", "b"]), ("", [""]), ("a,", ["a", ""]), ('"a,""b""",c', ['"a,""b"""', "c"]),
    ('"' + "x" * 100_000 + '",1', ['"' + "x" * 100_000 + '"', "1"]),
    ('"' + '""' * 50_000 + '",1', ['"' + '""' * 50_000 + '"', "1"])])
def test_fields_of_a_record(spark, text, fields):
    row = spark.createDataFrame([(text,)], "text string").select(
        csv_fields.split_fields(F.col("text")).alias("fields")).first()
    assert row["fields"] == fields


@pytest.mark.parametrize("value, fits", [("340", True), ("-1", True), ("340\r", False),
                                         ("340\n", False), ("3.5", False)])
def test_bare_integers(spark, value, fits):
    row = spark.createDataFrame([(value,)], "v string").select(
        F.col("v").rlike(csv_fields.INT_PATTERN)).first()
    assert row[0] is fits
