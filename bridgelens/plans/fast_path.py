"""What routers could have fronted, and whether their balances add up.

A fast transfer ties up its first router's funds from the call until the destination
chain has released them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.functions.amounts import scale_amount
from bridgelens.functions.labels import first_router
from bridgelens.plans.liquidity import KEY, SNAPSHOT_KEY, ledger_events, release_hours
from bridgelens.plans.transfers import asset_decimals_by_canonical, call_amounts

_LEDGER, _TIED, _CALL = 0, 1, 2


def tied_up(current: DataFrame, assets: DataFrame) -> DataFrame:
    """Fast transfers as ``amount`` taken from a router's key at ``called`` and back at ``freed``."""
    fast = current.where((F.col("status") == "CompletedFast") & F.col("xcall_timestamp").isNotNull())
    fast = call_amounts(fast, assets).withColumn("router", first_router("routers")).where(F.col("router").isNotNull())
    return fast.select(
        "router", F.col("destination_domain").alias("domain"), F.col("destination_local_asset").alias("asset"),
        F.col("xcall_timestamp").alias("called"),
        (F.col("xcall_timestamp") + 3600 * release_hours(F.col("destination_domain"))).alias("freed"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
    )


def _sums_until(times: np.ndarray, amounts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Exact sum of the amounts up to each moment, in units of 2^-64: a huge amount that
    came and went must leave nothing behind."""
    order = np.argsort(times, kind="stable")
    sums = [0]
    for amount in amounts[order].tolist():
        sums.append(sums[-1] + int(amount * 2.0**64))
    return np.array(sums, object)[np.searchsorted(times[order], at, side="right")]


def _offers(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Best liquidity and number of able routers at each call of a pair's time slice."""
    for rows in groups:
        calls, tied = rows[rows["kind"] == _CALL], rows[rows["kind"] == _TIED]
        if calls.empty:
            continue
        at, amount = calls["at"].to_numpy(), calls["value"].to_numpy(float)
        best, able = np.full(len(calls), -np.inf), np.zeros(len(calls), np.int64)
        tied = dict(iter(tied.groupby("router")))
        for router, own in rows[rows["kind"] == _LEDGER].sort_values("at").groupby("router"):
            place = np.searchsorted(own["at"].to_numpy(), at, side="right")
            level = np.append(-np.inf, np.cumsum(own["value"].to_numpy()))[place]
            if router in tied:
                busy = tied[router]
                taken, back = (_sums_until(busy[c].to_numpy(np.int64), busy["value"].to_numpy(), at) for c in ("at", "freed"))
                level = level - ((taken - back) / 2**64).astype(float)
            best = np.maximum(best, level)
            able += level >= amount
        yield pd.DataFrame({
            "transfer_id": calls["transfer_id"], "xcall_timestamp": at, "destination_domain": calls["domain"],
            "destination_local_asset": calls["asset"], "amount": amount, "best_liquidity": np.where(np.isinf(best), np.nan, best),
            "routers_able": pd.Series(able, calls.index, "Int64").mask(np.isnan(amount)),
        })


def fast_path_shortfalls(liquidity_events: DataFrame, current: DataFrame, assets: DataFrame, slice_seconds: int = 6 * 3600) -> DataFrame:
    """For each transfer that no router fronted: how many could have at its call, and the
    largest liquidity on offer.

    A router is a candidate once it has a liquidity event for the destination's chain and
    token; its liquidity is what it added, less what fast transfers tie up.  A pair of
    chain and token is worked on in slices of ``slice_seconds``, each opened with every
    router's level, so a busy pair is spread over many tasks.
    """
    def in_slice(time):
        return F.floor(F.col(time) / slice_seconds)

    pair = ["domain", "asset", "slice"]
    events = ledger_events(liquidity_events).select(
        *KEY, in_slice("timestamp").alias("slice"), F.col("timestamp").alias("at"), F.coalesce("signed_amount", F.lit(0.0)).alias("value"))
    tied = tied_up(current, assets).select(
        *KEY, F.explode(F.sequence(in_slice("called"), in_slice("freed"))).alias("slice"), F.col("called").alias("at"), "freed", F.col("amount").alias("value"))

    listed = F.trim("routers")
    slow = current.where((F.col("status") == "CompletedSlow") & F.col("xcall_timestamp").isNotNull() & (F.col("routers").isNull() | listed.isin("[]", "{}")))
    calls = call_amounts(slow, assets).select(
        "transfer_id", F.col("destination_domain").alias("domain"), F.col("destination_local_asset").alias("asset"),
        in_slice("xcall_timestamp").alias("slice"), F.col("xcall_timestamp").alias("at"), F.col("amount").alias("value"))

    # One row per router and slice, also for slices that only have calls, carries the level along.
    totals = events.groupBy(*KEY, "slice").agg(F.sum("value").alias("value"))
    wanted = calls.select(*pair).distinct().join(totals.select(*KEY).distinct(), ["domain", "asset"]).withColumn("wanted", F.lit(True))
    before = Window.partitionBy(*KEY).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    opening = totals.join(wanted, [*KEY, "slice"], "full").withColumn("value", F.sum("value").over(before))
    opening = opening.where(F.col("wanted") & F.col("value").isNotNull()).select(*KEY, "slice", (F.col("slice") * slice_seconds - 1).alias("at"), "value")

    rows = events.unionByName(opening).withColumn("kind", F.lit(_LEDGER))
    for more, kind in ((tied, _TIED), (calls, _CALL)):
        rows = rows.unionByName(more.withColumn("kind", F.lit(kind)), allowMissingColumns=True)
    # Slices without a call need no work in Python.
    rows = rows.join(calls.select(*pair).distinct().select(*[F.col(c).alias(f"_{c}") for c in pair]),
                     F.expr(" AND ".join(f"{c} <=> _{c}" for c in pair)), "left_semi")
    return rows.groupBy(*pair).applyInPandas(
        _offers, "transfer_id string, xcall_timestamp long, destination_domain string, destination_local_asset string, amount double, best_liquidity double, routers_able long")


def balance_reconcile(balance_snapshots: DataFrame, liquidity_events: DataFrame, current: DataFrame, assets: DataFrame) -> DataFrame:
    """Each change between two balance snapshots of a router, what ledger events and fast
    transfers explain of it, and what they leave ``unexplained``.

    Amounts are in whole tokens.  ``locked`` was taken by transfers called since the
    snapshot before and not released yet, ``released`` came back from earlier ones.
    """
    in_order = Window.partitionBy(*SNAPSHOT_KEY).orderBy("snapshot_time")
    states = balance_snapshots.groupBy(*SNAPSHOT_KEY, "snapshot_time").agg(F.max("balance").alias("balance"))
    decimals = asset_decimals_by_canonical(assets).select(F.col("canonical_id").alias("asset_canonical_id"), F.col("domain").alias("asset_domain"), "decimals")
    spans = states.select(
        *SNAPSHOT_KEY, "snapshot_time", F.lag("snapshot_time").over(in_order).alias("previous_time"), (F.col("balance") - F.lag("balance").over(in_order)).alias("_change"))
    spans = spans.where(F.col("previous_time").isNotNull()).join(decimals, ["asset_canonical_id", "asset_domain"], "left")
    span = [*SNAPSHOT_KEY, "snapshot_time", "previous_time"]
    spans = spans.select(*span, scale_amount(F.col("_change"), F.col("decimals")).alias("balance_change"))

    # ``other`` is the transfer's other end: funds that came and went within a span are in neither sum.
    ends = F.array(
        F.struct(F.lit("locked").alias("kind"), F.col("called").alias("at"), F.col("freed").alias("other")),
        F.struct(F.lit("released").alias("kind"), F.col("freed").alias("at"), F.col("called").alias("other")))
    moves = tied_up(current, assets).select(*KEY, "amount", F.inline(ends)).unionByName(
        ledger_events(liquidity_events).select(*KEY, F.col("signed_amount").alias("amount"), F.lit("ledger").alias("kind"), F.col("timestamp").alias("at"), F.lit(None).cast("long").alias("other")))
    tokens = assets.select(F.col("canonical_id").alias("asset_canonical_id"), "domain", F.col("id").alias("asset")).distinct()
    moves = moves.join(tokens, ["domain", "asset"]).select(
        F.col("router").alias("router_address"), "asset_canonical_id", F.col("domain").alias("asset_domain"), "kind", "amount",
        F.timestamp_seconds("at").alias("at"), F.timestamp_seconds("other").alias("other"))
    # Spans and moves meet by day, so that a busy router is spread over many tasks.
    days = spans.select(*span, F.explode(F.sequence(F.to_date("previous_time"), F.to_date("snapshot_time"))).alias("_day"))
    found = moves.withColumn("_day", F.to_date("at")).join(days, [*SNAPSHOT_KEY, "_day"]).where(
        (F.col("at") > F.col("previous_time")) & (F.col("at") <= F.col("snapshot_time"))
        & F.when(F.col("kind") == "locked", F.col("other") > F.col("snapshot_time")).when(F.col("kind") == "released", F.col("other") <= F.col("previous_time")).otherwise(True))

    kinds = ["ledger", "locked", "released"]
    sums = found.groupBy(*span).agg(*[F.sum(F.when(F.col("kind") == k, F.col("amount"))).alias(k) for k in kinds])
    out = spans.join(sums, span, "left").na.fill(0.0, kinds)
    return out.select(
        *span, "balance_change", F.col("ledger").alias("ledger_change"), "locked", "released",
        (F.col("balance_change") - (F.col("ledger") - F.col("locked") + F.col("released"))).alias("unexplained"))
