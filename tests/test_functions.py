"""Column expressions on small hand-built rows, odd values included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bridgelens.functions import (
    asset_group, caller_type, first_router, hex_uint, hour_bucket, percent_netted, price_group,
    router_text, signed_amount, uint_text,
)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_uint_text_accepts_only_plain_digits(spark):
    vals = ["0", "123", "9" * 38, "9" * 39, "-5", " 12", "1.5", "", None, "12a"]
    got = [r[0] for r in one_col(spark, vals).select(uint_text("v")).collect()]
    assert got == [Decimal(0), Decimal(123), Decimal("9" * 38), None, None, None, None, None, None, None]


def test_hex_uint_wide_values(spark):
    # 3e21 needs more than 64 bits; 30 hex digits is the widest accepted.
    big = 3 * 10**21
    vals = ["0x" + format(big, "x"), "0xFF", "0x", "0x" + "f" * 30, "0x" + "f" * 31, "0xzz", None, "12"]
    got = [r[0] for r in one_col(spark, vals).select(hex_uint("v")).collect()]
    assert got == [Decimal(big), Decimal(255), None, Decimal(16**30 - 1), None, None, None, None]


def test_first_router_forms(spark):
    vals = ['["0xa", "0xb"]', "[]", "{0xc,0xd}", "{0xe}", "{}", None, '["0xf"]']
    got = [r[0] for r in one_col(spark, vals).select(first_router("v")).collect()]
    assert got == ["0xa", None, "0xc", "0xe", None, None, "0xf"]


def test_router_text_strips_brackets(spark):
    vals = ['["0xa","0xb"]', "[]", "{0xc,0xd}", None]
    got = [r[0] for r in one_col(spark, vals).select(router_text("v")).collect()]
    assert got == ["0xa,0xb", "", "0xc,0xd", None]


def test_asset_and_price_groups(spark):
    vals = ["ETH", "nextWETH", "NEXT", "nextxETH", "XETH", "USDC", "next", None]
    df = one_col(spark, vals).select(asset_group("v").alias("a"), price_group("v").alias("p"))
    got = [(r.a, r.p) for r in df.collect()]
    assert got == [
        ("WETH", "WETH"), ("WETH", "WETH"), ("NEXT", "NEXT"), ("xETH", "WETH"), ("XETH", "WETH"),
        ("USDC", "USDC"), ("", ""), (None, None),
    ]


def test_caller_type_ignores_case_and_null_is_eoa(spark):
    df = spark.createDataFrame([("0xA", "0xa"), ("0xa", "0xb"), (None, "0xb"), ("0xa", None)], "c string, o string")
    assert [r[0] for r in df.select(caller_type("c", "o")).collect()] == ["EOA", "Contract", "EOA", "EOA"]


def test_signed_amount(spark):
    df = spark.createDataFrame([("Add", 5.0), ("Remove", 5.0), ("add", 5.0), (None, 5.0), ("Add", None)], "e string, a double")
    assert [r[0] for r in df.select(signed_amount("e", "a")).collect()] == [5.0, -5.0, -5.0, -5.0, None]


def test_percent_netted_zero_total_is_null(spark):
    df = spark.createDataFrame([(50.0, 50.0), (100.0, 0.0), (0.0, 0.0), (75.0, 25.0)], "i double, o double")
    got = [r[0] for r in df.select(percent_netted(F.col("i"), F.col("o"))).collect()]
    assert got == [100.0, 0.0, None, 50.0]


def test_nine_hour_buckets_restart_at_midnight(spark):
    ts = [dt.datetime(2024, 1, 1, h, 30) for h in (0, 8, 9, 17, 18, 23)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp").select(hour_bucket("t", 9))
    got = [r[0].hour for r in df.collect()]
    assert got == [0, 0, 9, 9, 18, 18]


def test_rebase_amount(spark):
    from bridgelens.functions import rebase_amount

    df = spark.createDataFrame([(Decimal(1500000), 6.0), (Decimal(7), 18.0), (None, 6.0)], "r decimal(38,0), d double")
    assert [r[0] for r in df.select(rebase_amount(F.col("r"), F.col("d"))).collect()] == [1.5e18, 7.0, None]
