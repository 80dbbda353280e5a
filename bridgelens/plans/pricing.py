"""Symbols, price groups and USD prices resampled from irregular ticks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.labels import DEFAULT_PRICE_PROXIES, asset_group, price_group


def price_groups(token_symbols: DataFrame, proxies: Mapping[str, str] = DEFAULT_PRICE_PROXIES) -> DataFrame:
    """Every distinct (token address, trimmed curated name) with its asset group and price group."""
    named = token_symbols.select("token_address", F.trim("token_name").alias("name")).where(
        F.col("name").isNotNull()
    ).distinct()
    return named.select(
        "token_address", "name",
        asset_group(F.col("name")).alias("asset_group"),
        price_group(F.col("name"), proxies).alias("price_group"),
    )


def curated_name(token_symbols: DataFrame) -> DataFrame:
    """``token_address, name``: the smallest trimmed curated name of each address."""
    return token_symbols.groupBy("token_address").agg(F.min(F.trim("token_name")).alias("name"))


def canonical_symbols(assets: DataFrame, token_symbols: DataFrame) -> DataFrame:
    """A canonical asset's symbol: the curated name of its adopted address on its canonical domain."""
    home = assets.where(F.col("domain") == F.col("canonical_domain")).select(
        "canonical_id", F.col("adopted").alias("token_address")
    )
    names = token_symbols.select("token_address", F.trim("token_name").alias("name")).where(
        F.col("name").isNotNull()
    )
    return home.join(names, ["token_address"]).groupBy("canonical_id").agg(F.min("name").alias("symbol"))


def hourly_prices(
    price_ticks: DataFrame,
    assets: DataFrame,
    token_symbols: DataFrame,
    proxies: Mapping[str, str] = DEFAULT_PRICE_PROXIES,
) -> DataFrame:
    """Plain mean of positive tick prices per (price group, UTC hour), with the tick count."""
    sym = canonical_symbols(assets, token_symbols).withColumn("price_group", price_group(F.col("symbol"), proxies))
    ticks = price_ticks.where(F.col("price").isNotNull() & (F.col("price") != 0)).select(
        "canonical_id", "price", F.date_trunc("hour", F.timestamp_seconds("timestamp")).alias("hour")
    )
    return ticks.join(sym.select("canonical_id", "price_group"), ["canonical_id"]).groupBy(
        "price_group", "hour"
    ).agg(F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("ticks"))


def latest_prices(price_ticks: DataFrame) -> DataFrame:
    """Each canonical asset's newest non-NULL tick (greatest timestamp, then id).

    An aggregate of a (timestamp, id, price) struct: partial aggregation
    keeps one row per asset and task before the shuffle, whatever the skew.
    """
    newest = F.max(F.struct("timestamp", "id", "price")).alias("_t")
    return (
        price_ticks.where(F.col("price").isNotNull())
        .groupBy("canonical_id")
        .agg(newest)
        .select("canonical_id", F.col("_t.price").alias("price"), F.col("_t.timestamp").alias("timestamp"),
                F.col("_t.id").alias("id"))
    )
