"""Router health: current balances valued in USD, latest bids, activity,
trailing routed volume, and per-asset liquidity totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.amounts import scale_amount
from bridgelens.functions.labels import first_router
from bridgelens.plans.liquidity import current_balances
from bridgelens.plans.pricing import latest_prices
from bridgelens.sources.monitoring import flatten_router_status

VALUE_COLUMNS = ["balance", "fees_earned", "locked", "supplied", "removed"]
USD_NAMES = {"balance": "balance_usd", "fees_earned": "fee_earned_usd", "locked": "locked_usd",
             "supplied": "supplied_usd", "removed": "removed_usd"}
ACTIVE_HOURS = 4
TRAILING_DAYS = (1, 7, 30)


def router_balances_usd(
    balance_snapshots: DataFrame, liquidity_events: DataFrame, assets: DataFrame, price_ticks: DataFrame
) -> DataFrame:
    """Every router's current balances, valued at each asset's latest price.

    Routers without any balance keep one row with NULL asset and values.  A
    missing price shows as 0 while the USD columns stay NULL.
    """
    cur = current_balances(balance_snapshots).drop("snapshot_time")
    routers = (
        liquidity_events.select(F.col("router").alias("router_address"))
        .union(balance_snapshots.select("router_address"))
        .distinct()
    )
    dec = assets.groupBy(F.col("canonical_id").alias("asset_canonical_id"), F.col("domain").alias("asset_domain")).agg(
        F.max("decimal").alias("decimal")
    )
    px = latest_prices(price_ticks).select(F.col("canonical_id").alias("asset_canonical_id"), F.col("price").alias("_price"))
    b = (
        routers.join(cur, ["router_address"], "left")
        .join(dec, ["asset_canonical_id", "asset_domain"], "left")
        .join(px, ["asset_canonical_id"], "left")
    )
    usd = [
        (scale_amount(F.col(c), F.col("decimal")) * F.col("_price")).alias(USD_NAMES[c]) for c in VALUE_COLUMNS
    ]
    return b.select(
        "router_address", "asset_canonical_id", "asset_domain", *VALUE_COLUMNS, "decimal",
        F.when(F.col("asset_canonical_id").isNotNull(), F.coalesce("_price", F.lit(0.0))).alias("asset_usd_price"),
        *usd,
    )


def router_bids(router_status: DataFrame) -> DataFrame:
    """Latest bid of each router per destination chain and token, compared as numbers."""
    bids = flatten_router_status(router_status).where(F.col("last_bid").isNotNull())
    return bids.groupBy("router_address", "destination_domain", "token_address").agg(
        F.max("last_bid").alias("last_bid")
    ).withColumn("last_bid_time", F.timestamp_seconds("last_bid"))


def router_list(routers):
    """All routers of a transfer, from a JSON array or ``{a,b}`` text."""
    r = F.trim(routers)
    from_array = F.from_json(r, "array<string>")
    from_braces = F.transform(
        F.split(F.regexp_replace(r, r"^\{|\}$", ""), ","), lambda x: F.trim(F.regexp_replace(x, '"', ""))
    )
    parsed = F.when(r.startswith("["), from_array).when(r.startswith("{"), from_braces)
    return F.filter(parsed, lambda x: x.isNotNull() & (x != ""))


def _asset_tokens(assets: DataFrame) -> DataFrame:
    """(canonical_id, domain, token) for the local and adopted address of every asset row."""
    return assets.select(
        "canonical_id", "domain", F.explode(F.array("local", "adopted")).alias("token")
    ).where(F.col("token").isNotNull()).distinct()


def router_activity(
    balances_usd: DataFrame,
    bids: DataFrame,
    current: DataFrame,
    assets: DataFrame,
    as_of: dt.datetime,
    active_hours: int = ACTIVE_HOURS,
) -> DataFrame:
    """Active when the later of the latest bid and latest routed transfer is at most
    ``active_hours`` whole hours before ``as_of``, and not after it."""
    rows = balances_usd.where(F.col("asset_canonical_id").isNotNull()).select(
        "router_address", "asset_canonical_id", "asset_domain", "balance_usd"
    )
    tokens = _asset_tokens(assets).select(
        F.col("canonical_id").alias("asset_canonical_id"), F.col("domain").alias("asset_domain"), F.col("token").alias("token_address")
    )
    bid = (
        bids.select("router_address", F.col("destination_domain").alias("asset_domain"), "token_address", "last_bid")
        .join(tokens, ["asset_domain", "token_address"])
        .groupBy("router_address", "asset_canonical_id", "asset_domain")
        .agg(F.max("last_bid").alias("last_bid"))
    )
    transfers = (
        current.select(
            F.explode(router_list(F.col("routers"))).alias("router_address"),
            F.col("destination_domain").alias("asset_domain"),
            F.col("canonical_id").alias("asset_canonical_id"),
            "xcall_timestamp",
        )
        .groupBy("router_address", "asset_canonical_id", "asset_domain")
        .agg(F.max("xcall_timestamp").alias("last_transfer"))
    )
    keys = ["router_address", "asset_canonical_id", "asset_domain"]
    out = rows.join(bid, keys, "left").join(transfers, keys, "left")
    last = F.greatest("last_bid", "last_transfer")
    age_hours = F.floor((F.lit(int(as_of.timestamp())) - F.col("last_active")) / 3600)
    return out.withColumn("last_active", last).select(
        *keys, "balance_usd", "last_bid", "last_transfer", "last_active",
        F.coalesce(age_hours.between(0, active_hours), F.lit(False)).alias("active"),
    )


def router_asset_balance(balances_usd: DataFrame, assets: DataFrame) -> DataFrame:
    """USD balance per (router, domain, token) where the token is the local or adopted
    address of the balance's asset on that domain; each balance counted once per token."""
    tokens = _asset_tokens(assets).select(
        F.col("canonical_id").alias("asset_canonical_id"), F.col("domain").alias("asset_domain"), "token"
    )
    return (
        balances_usd.where(F.col("asset_canonical_id").isNotNull())
        .join(tokens, ["asset_canonical_id", "asset_domain"])
        .groupBy(F.col("router_address").alias("router"), F.col("asset_domain").alias("destination_domain"),
                 F.col("token").alias("destination_transacting_asset"))
        .agg(F.sum("balance_usd").alias("balance_usd"))
    )


def router_metrics(
    enriched_full: DataFrame, balances_usd: DataFrame, assets: DataFrame, as_of: dt.date,
    days: tuple[int, ...] = TRAILING_DAYS,
) -> DataFrame:
    """Trailing 1/7/30-day volume (tokens and USD; all and fast) per first router and
    destination asset, in one aggregate, with the router's balance in that asset."""
    t = enriched_full.where(F.col("router").isNotNull()).withColumn(
        "_day", F.to_date(F.timestamp_seconds("xcall_timestamp"))
    )
    fast = F.col("status") == "CompletedFast"
    aggs = []
    for prefix, col in (("", "destination_amount"), ("usd_", "usd_amount")):
        for fast_prefix, cond_extra in (("", F.lit(True)), ("fast_", fast)):
            for n in days:
                inside = (F.col("_day") >= F.lit(as_of - dt.timedelta(days=n))) & (F.col("_day") <= F.lit(as_of)) & cond_extra
                aggs.append(
                    F.coalesce(F.sum(F.when(inside, F.col(col))), F.lit(0.0)).alias(f"{prefix}{fast_prefix}volume_{n}d")
                )
    g = t.groupBy("router", "destination_domain", "destination_transacting_asset").agg(
        *aggs, F.max("_day").alias("last_transfer_date")
    )
    bal = router_asset_balance(balances_usd, assets)
    order = [f"{p}{f}volume_{n}d" for p in ("", "usd_") for f in ("", "fast_") for n in days]
    return g.join(bal, ["router", "destination_domain", "destination_transacting_asset"], "left").select(
        "router", "destination_domain", "destination_transacting_asset", *order, "last_transfer_date", "balance_usd"
    )


def transfers_with_balances(enriched_full: DataFrame, balances_usd: DataFrame) -> DataFrame:
    """Each enriched transfer with its first router's USD balance in the transferred asset
    on the destination chain.  Balances are summed per key first, so rows never multiply."""
    bal = balances_usd.where(F.col("asset_canonical_id").isNotNull()).groupBy(
        F.col("router_address").alias("router"), F.col("asset_domain").alias("destination_domain"),
        F.col("asset_canonical_id").alias("canonical_id"),
    ).agg(F.sum("balance_usd").alias("router_balance_usd"))
    return enriched_full.join(bal, ["router", "destination_domain", "canonical_id"], "left").select(
        "transfer_id", "router", "usd_amount", "router_balance_usd"
    )


def router_liquidity_totals(balances_usd: DataFrame) -> DataFrame:
    """Total current router liquidity per (chain, canonical asset), in tokens and USD."""
    b = balances_usd.where(F.col("asset_canonical_id").isNotNull())
    return b.groupBy("asset_domain", "asset_canonical_id").agg(
        F.count(F.lit(1)).alias("routers"),
        F.sum(scale_amount(F.col("balance"), F.col("decimal"))).alias("total_balance"),
        F.sum(scale_amount(F.col("locked"), F.col("decimal"))).alias("total_locked"),
        F.sum("balance_usd").alias("total_balance_usd"),
    )
