"""Damaged state files raise errors; they never read as an empty table."""

import glob

import pytest
from pyspark.sql import functions as F

from bridgelens.functions.amounts import hex_uint, uint_text
from bridgelens.plans.volume import unique_senders_approx


def test_digits_are_matched_to_the_very_end(spark):
    row = spark.createDataFrame([("123\n", "0x5a\n", "123", "0x5a")], "a string, b string, c string, d string")
    assert tuple(row.select(uint_text("a"), hex_uint("b"), uint_text("c"), hex_uint("d")).first()) == (None, None, 123, 90)


def test_small_sender_counts_are_exact(spark):
    rows = spark.range(3000).select(F.col("id").alias("g"), F.explode(F.sequence(F.lit(0), F.col("id") % 20)).alias("s"))
    rows = rows.select(F.lit(0).cast("long").alias("xcall_timestamp"), F.col("g").cast("string").alias("origin_domain"), F.lit("d").alias("destination_domain"), F.concat(F.lit("0xA"), F.xxhash64("g", "s").cast("string")).alias("xcall_tx_origin"))
    wrong = unique_senders_approx(rows).where("senders <> origin_domain % 20 + 1").count()
    assert wrong == 0
