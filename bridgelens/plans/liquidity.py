"""Router liquidity: ledgers from the liquidity log, fast-path fees, funds
locked in flight, snapshot history, and the daily and hourly TVL series.

A router's position in one token on one chain is keyed
``(router, domain, asset)`` with ``asset`` the bridge's local token address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.functions.amounts import scale_amount, uint_text
from bridgelens.functions.labels import first_router, price_group, signed_amount
from bridgelens.operators.latest import latest_per_key
from bridgelens.operators.series import bucket_ledger, fill_gaps, running_total
from bridgelens.plans.pricing import curated_name
from bridgelens.plans.transfers import asset_decimals_by_canonical

KEY = ["router", "domain", "asset"]
FEE_RATE = 0.0005
MAIN_DOMAIN = "6648936"
# Hours before a fast transfer's locked funds come back to the router:
# the main chain settles slower than the others.
DEFAULT_RELEASE_HOURS = {MAIN_DOMAIN: 12}
OTHER_RELEASE_HOURS = 5
SNAPSHOT_KEY = ["router_address", "asset_canonical_id", "asset_domain"]


def ledger_events(liquidity_events: DataFrame) -> DataFrame:
    """The liquidity log with ``signed_amount`` (Add positive, anything else negative)."""
    return liquidity_events.withColumn("signed_amount", signed_amount("event", "amount"))


def running_liquidity(liquidity_events: DataFrame) -> DataFrame:
    """Running balance of each key after every event (equal timestamps share one value)."""
    ev = ledger_events(liquidity_events).select("id", *KEY, "timestamp", "signed_amount")
    return running_total(ev, KEY, "timestamp", "signed_amount", out="running_balance")


def liquidity_ledger(liquidity_events: DataFrame, unit: str) -> DataFrame:
    """Net movement and closing balance per key and UTC ``unit`` bucket (``day`` or ``hour``)."""
    ev = ledger_events(liquidity_events).withColumn(
        "bucket", F.date_trunc(unit, F.timestamp_seconds("timestamp"))
    )
    return bucket_ledger(ev, KEY, "bucket", "signed_amount").select(
        *KEY, "bucket", "net_movement", "closing_balance"
    )


def gap_filled_liquidity_daily(liquidity_events: DataFrame) -> DataFrame:
    """Dense daily series per key from its first to its last event day; the level
    carries through days without events, whose movement is NULL."""
    ev = ledger_events(liquidity_events).withColumn("day", F.to_date(F.timestamp_seconds("timestamp")))
    daily = bucket_ledger(ev, KEY, "day", "signed_amount")
    return fill_gaps(daily, KEY, "day", "day", flows=["net_movement"]).select(
        *KEY, "day", "net_movement", "closing_balance"
    )


def fast_volume(current: DataFrame, assets: DataFrame, unknown_decimals_as_zero: bool = False) -> DataFrame:
    """Fast-path transfers credited to their first router: ``router, domain, asset,
    xcall_timestamp, amount`` with the amount in tokens of the adopted decimals.

    Unknown decimals give a NULL amount; ``unknown_decimals_as_zero`` instead
    counts raw base units, as some legacy dashboards did.
    """
    dec = asset_decimals_by_canonical(assets, "adopted_decimal").withColumnRenamed("domain", "destination_domain")
    if unknown_decimals_as_zero:
        dec = dec.withColumn("decimals", F.coalesce("decimals", F.lit(0.0)))
    fast = current.where(F.col("status") == "CompletedFast").withColumn("router", first_router("routers"))
    fast = fast.where(F.col("router").isNotNull())
    decimals = F.coalesce("decimals", F.lit(0.0)) if unknown_decimals_as_zero else F.col("decimals")
    return fast.join(dec, ["canonical_id", "destination_domain"], "left").select(
        "router",
        F.col("destination_domain").alias("domain"),
        F.col("destination_local_asset").alias("asset"),
        "xcall_timestamp",
        scale_amount(uint_text("origin_transacting_amount"), decimals).alias("amount"),
    )


def router_fee_accrual(current: DataFrame, assets: DataFrame, rate: float = FEE_RATE) -> DataFrame:
    """Daily fast volume, fee at ``rate`` and cumulative fee per key."""
    fv = fast_volume(current, assets).withColumn("day", F.to_date(F.timestamp_seconds("xcall_timestamp")))
    # A transfer without a call time has no day; it sorts last so it never
    # leaks into the cumulative fee of a dated day.
    w = Window.partitionBy(*KEY).orderBy(F.col("day").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        fv.groupBy(*KEY, "day")
        .agg(F.sum("amount").alias("router_volume"))
        .withColumn("router_fee", F.col("router_volume") * F.lit(rate))
        .withColumn("cumulative_fee", F.sum("router_fee").over(w))
    )


def release_hours(domain, delays: dict[str, int] | None = None, default: int = OTHER_RELEASE_HOURS):
    delays = DEFAULT_RELEASE_HOURS if delays is None else delays
    expr = F.lit(default)
    for d, h in delays.items():
        expr = F.when(domain == d, F.lit(h)).otherwise(expr)
    return expr


def lock_and_release(
    current: DataFrame, assets: DataFrame, delays: dict[str, int] | None = None, default_delay: int = OTHER_RELEASE_HOURS
) -> DataFrame:
    """Funds a fast transfer locks at its call hour and releases after the chain's delay.

    Each transfer yields a lock row and a release row, summed in one
    aggregation per (key, hour).
    """
    fv = fast_volume(current, assets).withColumn(
        "_h", F.date_trunc("hour", F.timestamp_seconds("xcall_timestamp"))
    )
    delay = release_hours(F.col("domain"), delays, default_delay)
    rows = F.array(
        F.struct(F.col("_h").alias("hour"), F.col("amount").alias("locked"), F.lit(None).cast("double").alias("released")),
        F.struct(F.timestamp_add("HOUR", delay, F.col("_h")).alias("hour"), F.lit(None).cast("double").alias("locked"),
                 F.col("amount").alias("released")),
    )
    return (
        fv.select(*KEY, F.inline(rows))
        .groupBy(*KEY, "hour")
        .agg(F.coalesce(F.sum("locked"), F.lit(0.0)).alias("locked"),
             F.coalesce(F.sum("released"), F.lit(0.0)).alias("released"))
    )


def current_balances(balance_snapshots: DataFrame) -> DataFrame:
    """Each (router, canonical asset, domain)'s newest snapshot: its current state."""
    return latest_per_key(balance_snapshots, SNAPSHOT_KEY, [F.col("snapshot_time").desc()])


def closing_balance_snapshots(balance_snapshots: DataFrame) -> DataFrame:
    """The last captured state of each key per UTC day."""
    snap = balance_snapshots.withColumn("day", F.to_date("snapshot_time"))
    last = latest_per_key(snap, [*SNAPSHOT_KEY, "day"], [F.col("snapshot_time").desc()])
    return last.select(
        *SNAPSHOT_KEY, "day", "snapshot_time", "balance", "fees_earned", "locked", "supplied", "removed"
    )


def _local_token(assets: DataFrame) -> DataFrame:
    """(canonical_id, domain) -> local address and greatest decimal."""
    one = latest_per_key(
        assets, ["canonical_id", "domain"], [F.col("decimal").desc_nulls_last(), F.col("local")]
    ).select("canonical_id", "domain", "local")
    dec = assets.groupBy("canonical_id", "domain").agg(F.max("decimal").alias("decimal"))
    return one.join(dec, ["canonical_id", "domain"])


def _price_group_of_local(token_symbols: DataFrame) -> DataFrame:
    return curated_name(token_symbols).select(
        F.col("token_address").alias("asset"), price_group(F.col("name")).alias("price_group")
    )


def daily_tvl(
    liquidity_events: DataFrame,
    current: DataFrame,
    balance_snapshots: DataFrame,
    assets: DataFrame,
    token_symbols: DataFrame,
    hourly_prices: DataFrame,
    rate: float = FEE_RATE,
) -> DataFrame:
    """Daily locked value, fees and total balance per key, in tokens and USD.

    The day's last snapshot overrides the ledger; a day with neither carries
    the previous level.  Fees come from snapshots, else the accrued
    cumulative fee.  Days run from the key's first to its last observation,
    every day present; unpriced days stay with NULL USD values.
    """
    ledger = (
        ledger_events(liquidity_events)
        .withColumn("day", F.to_date(F.timestamp_seconds("timestamp")))
    )
    ledger = bucket_ledger(ledger, KEY, "day", "signed_amount").select(
        *KEY, "day", F.col("closing_balance").alias("ledger_locked")
    )
    fees = router_fee_accrual(current, assets, rate).select(
        *KEY, "day", "router_volume", "router_fee", "cumulative_fee"
    )
    snaps = closing_balance_snapshots(balance_snapshots).join(
        _local_token(assets).select(
            F.col("canonical_id").alias("asset_canonical_id"), F.col("domain").alias("asset_domain"), "local", "decimal"
        ),
        ["asset_canonical_id", "asset_domain"],
    ).select(
        F.col("router_address").alias("router"), F.col("asset_domain").alias("domain"),
        F.col("local").alias("asset"), "day",
        scale_amount(F.col("balance"), F.col("decimal")).alias("snap_locked"),
        scale_amount(F.col("fees_earned"), F.col("decimal")).alias("snap_fee"),
    )
    # Two snapshot keys can map to one local token; keep one row per key-day.
    snaps = snaps.groupBy(*KEY, "day").agg(F.max("snap_locked").alias("snap_locked"), F.max("snap_fee").alias("snap_fee"))
    days = ledger.join(fees, [*KEY, "day"], "full").join(snaps, [*KEY, "day"], "full")
    days = days.select(
        *KEY, "day", "router_volume", "router_fee",
        F.coalesce("snap_locked", "ledger_locked").alias("_locked_obs"),
        F.coalesce("snap_fee", "cumulative_fee").alias("_fee_obs"),
    )
    dense = fill_gaps(days, KEY, "day", "day", flows=["router_volume", "router_fee", "_locked_obs", "_fee_obs"])
    w = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    dense = dense.withColumn("total_locked", F.last("_locked_obs", ignorenulls=True).over(w)).withColumn(
        "total_fee_earned", F.last("_fee_obs", ignorenulls=True).over(w)
    )
    daily_price = hourly_prices.groupBy("price_group", F.to_date("hour").alias("day")).agg(
        F.avg("avg_price").alias("price")
    )
    out = (
        dense.join(_price_group_of_local(token_symbols), ["asset"], "left")
        .join(daily_price, ["price_group", "day"], "left")
        .withColumn(
            "total_balance",
            F.coalesce("total_locked", F.lit(0.0)) + F.coalesce("total_fee_earned", F.lit(0.0)),
        )
    )
    return out.select(
        "day", *KEY, "router_volume", "router_fee", "total_locked", "total_fee_earned", "total_balance",
        "price",
        (F.col("total_locked") * F.col("price")).alias("total_locked_usd"),
        (F.col("total_balance") * F.col("price")).alias("total_balance_usd"),
    )


def router_fee_yield(daily: DataFrame, days: int = 7) -> DataFrame:
    """Yearly fee yield on each key's locked liquidity, from ``daily_tvl`` rows.

    Fees and locked amounts are taken over the day and up to ``days - 1`` before it, in
    token units, so prices do not matter.  A fraction; NULL unless the mean locked
    amount is above zero.
    """
    recent = Window.partitionBy(*KEY).orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    fees = F.sum(F.coalesce("router_fee", F.lit(0.0))).over(recent)
    found = daily.select("day", *KEY, fees.alias("fees"), F.avg("total_locked").over(recent).alias("avg_locked"), F.count(F.lit(1)).over(recent).alias("_days"))
    apr = F.when(F.col("avg_locked") > 0, 365 * (F.col("fees") / F.col("_days")) / F.col("avg_locked"))
    return found.withColumn("fee_apr", apr).drop("_days")


def hourly_position(
    liquidity_events: DataFrame,
    current: DataFrame,
    assets: DataFrame,
    delays: dict[str, int] | None = None,
) -> DataFrame:
    """Dense hourly position of every key: ``router_dw`` (the hour's net ledger
    movement, NULL without events), ``locked``/``released`` (0 when none), the
    cumulative ``ledger_balance`` and the funds ``in_flight`` (cumulative locks
    minus cumulative releases, with both cumulative sums kept).  Hours run
    from a key's first event, lock or release to its last."""
    ledger = liquidity_ledger(liquidity_events, "hour").select(
        *KEY, F.col("bucket").alias("hour"), F.col("net_movement").alias("router_dw")
    )
    locks = lock_and_release(current, assets, delays)
    hours = ledger.join(locks, [*KEY, "hour"], "full")
    dense = fill_gaps(hours, KEY, "hour", "hour", flows=["router_dw", "locked", "released"])
    dense = dense.withColumn("locked", F.coalesce("locked", F.lit(0.0))).withColumn(
        "released", F.coalesce("released", F.lit(0.0))
    )
    w = Window.partitionBy(*KEY).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return (
        dense.withColumn("ledger_balance", F.sum(F.coalesce("router_dw", F.lit(0.0))).over(w))
        .withColumn("cum_locked", F.sum("locked").over(w))
        .withColumn("cum_released", F.sum("released").over(w))
        .withColumn("in_flight", F.col("cum_locked") - F.col("cum_released"))
    )


def hourly_liquidity(
    liquidity_events: DataFrame,
    current: DataFrame,
    assets: DataFrame,
    token_symbols: DataFrame,
    hourly_prices: DataFrame,
    rate: float = FEE_RATE,
    delays: dict[str, int] | None = None,
) -> DataFrame:
    """Hourly liquidity net of funds in flight: ledger balance minus cumulative
    locks plus cumulative releases.  Hours run from a key's first event,
    lock or release to its last; hours without a price are dropped."""
    dense = hourly_position(liquidity_events, current, assets, delays).withColumn(
        "total_locked", F.col("ledger_balance") - F.col("cum_locked") + F.col("cum_released")
    )
    priced = dense.join(_price_group_of_local(token_symbols), ["asset"], "left").join(
        hourly_prices.select("price_group", "hour", F.col("avg_price").alias("price")), ["price_group", "hour"]
    )
    return priced.select(
        "hour", *KEY, "router_dw", "locked", "released", "total_locked",
        (F.col("locked") * F.lit(rate)).alias("router_fee"), "price",
        (F.col("total_locked") * F.col("price")).alias("total_locked_usd"),
    )


def router_utilisation_hourly(
    liquidity_events: DataFrame,
    current: DataFrame,
    assets: DataFrame,
    delays: dict[str, int] | None = None,
) -> DataFrame:
    """Share of each router's ledger liquidity tied up in fast transfers not yet
    released, per key and hour: ``utilisation = in_flight / ledger_balance``
    (NULL when the balance is 0)."""
    pos = hourly_position(liquidity_events, current, assets, delays)
    return pos.select(
        "hour", *KEY, "ledger_balance", "in_flight",
        F.try_divide(F.col("in_flight"), F.col("ledger_balance")).alias("utilisation"),
    )


def slow_path_volume(
    current: DataFrame, assets: DataFrame, token_symbols: DataFrame, hourly_prices: DataFrame
) -> DataFrame:
    """Hourly unrouted slow-path volume per destination chain and asset group, in
    tokens and USD; hours whose price group has no price are dropped."""
    from bridgelens.functions.labels import asset_group

    dec = asset_decimals_by_canonical(assets, "adopted_decimal").withColumnRenamed("domain", "destination_domain")
    r = F.trim("routers")
    slow = current.where(
        (F.col("status") == "CompletedSlow") & (F.col("routers").isNull() | r.isin("[]", "{}"))
    )
    names = curated_name(token_symbols).withColumnRenamed("token_address", "destination_local_asset")
    t = slow.join(dec, ["canonical_id", "destination_domain"], "left").join(names, ["destination_local_asset"], "left")
    t = t.select(
        F.date_trunc("hour", F.timestamp_seconds("xcall_timestamp")).alias("hour"),
        "destination_domain",
        asset_group(F.col("name")).alias("asset_group"),
        price_group(F.col("name")).alias("price_group"),
        scale_amount(uint_text("origin_transacting_amount"), F.col("decimals")).alias("amount"),
    )
    g = t.groupBy("hour", "destination_domain", "asset_group", "price_group").agg(
        F.sum("amount").alias("destination_slow_volume")
    )
    return g.join(hourly_prices.select("price_group", "hour", F.col("avg_price").alias("price")),
                  ["price_group", "hour"]).select(
        "hour", "destination_domain", "asset_group", "price", "destination_slow_volume",
        (F.col("destination_slow_volume") * F.col("price")).alias("destination_slow_volume_usd"),
    )
