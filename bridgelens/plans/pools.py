"""Stable-swap pools: reserves valued in USD, utilisation by routers, trades, fees and yield."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.functions.amounts import scale_amount, uint_text
from bridgelens.operators.latest import latest_per_key
from bridgelens.operators.series import fill_gaps
from bridgelens.plans.pricing import latest_prices

ACTIVE_DAYS = 5


def pool_tvl(pools: DataFrame, assets: DataFrame, price_ticks: DataFrame) -> DataFrame:
    """Both reserves of each pool in tokens and USD, valued at the first token's latest price.

    The first token is matched to the asset table by local id or adopted
    address on the pool's chain; pools with NULL balances or no price drop.
    """
    toks = F.from_json("pooled_tokens", "array<string>")
    decs = F.from_json("pool_token_decimals", "array<double>")
    bals = F.from_json("balances", "array<string>")
    p = pools.where(F.col("balances").isNotNull()).select(
        "key", "domain",
        F.get(toks, 0).alias("token_1"), F.get(toks, 1).alias("token_2"),
        scale_amount(uint_text(F.get(bals, 0)), F.get(decs, 0)).alias("pool_1_amount"),
        scale_amount(uint_text(F.get(bals, 1)), F.get(decs, 1)).alias("pool_2_amount"),
    ).dropDuplicates(["domain", "key"])
    cand = assets.select("domain", "canonical_id", F.explode(F.array("id", "adopted")).alias("token_1")).where(
        F.col("token_1").isNotNull()
    ).distinct()
    px = latest_prices(price_ticks).select("canonical_id", "price")
    priced = p.join(cand, ["domain", "token_1"]).join(px, ["canonical_id"])
    one = latest_per_key(priced, ["domain", "key"], [F.col("canonical_id")])
    return one.select(
        "key", "domain", "token_1", "token_2", "price", "pool_1_amount", "pool_2_amount",
        (F.col("pool_1_amount") * F.col("price")).alias("usd_pool_1_amount"),
        (F.col("pool_2_amount") * F.col("price")).alias("usd_pool_2_amount"),
    )


def pool_metrics(pool_tvl_df: DataFrame, router_metrics_df: DataFrame, as_of: dt.date,
                 active_days: int = ACTIVE_DAYS, boundary_in_both: bool = False) -> DataFrame:
    """Per (chain, asset): routed USD volume, active/idle router capital, utilisation
    and pool reserves; rows from either side, ordered by 30-day volume descending.

    Capital last used exactly ``active_days`` ago is active; with
    ``boundary_in_both`` it is counted as idle too, as legacy reports did.
    """
    cutoff = F.lit(as_of - dt.timedelta(days=active_days))
    active = F.col("last_transfer_date") >= cutoff
    r = router_metrics_df.groupBy(
        F.col("destination_domain").alias("domain"), F.col("destination_transacting_asset").alias("asset")
    ).agg(
        F.sum("usd_volume_1d").alias("volume_1d_usd"),
        F.sum("usd_volume_7d").alias("volume_7d_usd"),
        F.sum("usd_volume_30d").alias("volume_30d_usd"),
        F.max("last_transfer_date").alias("last_txn_date"),
        F.sum(F.when(active, F.col("balance_usd"))).alias("active_balance_usd"),
        F.sum(F.when(
            (F.col("last_transfer_date") <= cutoff) if boundary_in_both else ~F.coalesce(active, F.lit(False)),
            F.col("balance_usd"),
        )).alias("inactive_balance_usd"),
        F.sum("balance_usd").alias("total_balance_usd"),
    )
    pl = pool_tvl_df.groupBy("domain", F.col("token_2").alias("asset")).agg(
        F.max(F.col("usd_pool_1_amount") + F.col("usd_pool_2_amount")).alias("pool_balance")
    )
    j = r.join(pl, ["domain", "asset"], "full")
    util = {1: "utilization_last_1_day", 7: "utilization_last_7_days", 30: "utilization_last_30_days"}
    out = j.select(
        "domain", "asset", "volume_1d_usd", "volume_7d_usd", "volume_30d_usd", "last_txn_date",
        "active_balance_usd", "inactive_balance_usd", "total_balance_usd",
        *[F.try_divide(F.col(f"volume_{n}d_usd"), F.col("total_balance_usd")).alias(name) for n, name in util.items()],
        "pool_balance",
    )
    return out.orderBy(F.col("volume_30d_usd").desc_nulls_last())


POOL = ["domain", "pool_id"]
# A JSON array of at least two digit texts.
RESERVES_PATTERN = r'^\s*\[\s*"[0-9]+"(\s*,\s*"[0-9]+")+\s*\]\s*\z'
YIELD_DAYS = 7


def swap_volume(swaps: DataFrame, unit: str = "hour") -> DataFrame:
    """Tokens sold to each pool and number of trades per ``unit`` (``hour`` or ``day``)."""
    return swaps.groupBy(*POOL, F.date_trunc(unit, F.timestamp_seconds("timestamp")).alias("bucket")).agg(
        F.sum("tokens_sold").alias("volume"), F.count(F.lit(1)).alias("trades")
    )


def daily_pool_tvl(swaps: DataFrame, pools: DataFrame) -> DataFrame:
    """Trades, volume, fees and closing reserves of every pool, for each UTC day from its
    first trade to its last.

    Reserves are those after the day's last trade that reports them.  A day without one
    keeps the level of the day before; they are NULL before the first, and for pools
    that ``pools`` lacks.  Trades are reduced to days before any window orders them.
    """
    raw = F.from_json("balances", "array<string>")
    reported = F.when(F.col("balances").rlike(RESERVES_PATTERN), F.struct(
        "timestamp", "id", F.get(raw, 0).cast("double").alias("first"), F.get(raw, 1).cast("double").alias("second")))
    days = swaps.groupBy(*POOL, F.to_date(F.timestamp_seconds("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum("tokens_sold"), F.lit(0.0)).alias("volume"),
        F.coalesce(F.sum("fee"), F.lit(0.0)).alias("fees"),
        F.max(reported).alias("_closing"),
    )
    so_far = Window.partitionBy(*POOL).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("_closing", F.last("_closing", ignorenulls=True).over(so_far))
    flows = ["trades", "volume", "fees"]
    dense = fill_gaps(days, POOL, "day", "day", flows=flows).na.fill(0, flows)
    decimals = F.from_json("pool_token_decimals", "array<double>")
    known = pools.groupBy("domain", F.col("key").alias("pool_id")).agg(F.max("pool_token_decimals").alias("pool_token_decimals"))
    known = known.select(*POOL, F.get(decimals, 0).alias("_d1"), F.get(decimals, 1).alias("_d2"))
    return dense.join(known, POOL, "left").select(
        *POOL, "day", *flows,
        scale_amount(F.col("_closing.first"), F.col("_d1")).alias("reserve_1"),
        scale_amount(F.col("_closing.second"), F.col("_d2")).alias("reserve_2"),
    )


def pool_fee_yield(daily: DataFrame, days: int = YIELD_DAYS) -> DataFrame:
    """``daily_pool_tvl`` rows with ``fee_apr``: a year of the mean daily fees over the
    mean reserves, both taken over the day and up to ``days - 1`` before it.

    A fraction, not a percentage; NULL unless the mean reserves are above zero.
    """
    recent = Window.partitionBy(*POOL).orderBy("day").rowsBetween(1 - days, 0)
    held = F.avg(F.col("reserve_1") + F.col("reserve_2")).over(recent)
    return daily.withColumn("fee_apr", F.when(held > 0, 365 * F.avg("fees").over(recent) / held))
