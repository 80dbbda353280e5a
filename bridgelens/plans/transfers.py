"""The current state of every transfer, its price, and worklists of late ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.functions.amounts import scale_amount, uint_text
from bridgelens.functions.time import epoch_date_text
from bridgelens.operators.asof import asof_lookup
from bridgelens.operators.latest import latest_per_key
from bridgelens.operators.series import fill_gaps


def current_transfers(transfers: DataFrame) -> DataFrame:
    """One row per transfer_id: the version with the greatest ``update_time``.

    Rows equal in (transfer_id, update_time) are identical copies, so any
    of them will do; the remaining columns only make the choice total.
    """
    return latest_per_key(
        transfers, ["transfer_id"], [F.col("update_time").desc(), F.col("status").desc_nulls_last()]
    )


def dated_transfers(current: DataFrame) -> DataFrame:
    """Current transfers with the UTC call date as ``yyyy-MM-dd`` text."""
    return current.select(
        "transfer_id", "status", "xcall_timestamp", epoch_date_text("xcall_timestamp").alias("xcall_date")
    )


def transfer_latency(current: DataFrame) -> DataFrame:
    """Call-to-execute (``ttv``) and call-to-reconcile (``ttr``) seconds; negatives kept."""
    return current.select(
        "transfer_id", "status",
        (F.col("execute_timestamp") - F.col("xcall_timestamp")).alias("ttv"),
        (F.col("reconcile_timestamp") - F.col("xcall_timestamp")).alias("ttr"),
    )


def asset_decimals_by_canonical(assets: DataFrame, column: str = "decimal") -> DataFrame:
    """Greatest ``column`` per (canonical_id, domain): a small lookup."""
    return assets.groupBy("canonical_id", "domain").agg(F.max(column).alias("decimals"))


# Most price intervals (one per tick and time bucket that it opens) shipped to every
# executor, packed to some 30 bytes each; beyond it the lookup falls back to the
# shuffled window method.
PRICE_INTERVAL_BROADCAST_ROWS = 8_000_000


class PriceLookup:
    """Tick prices prepared once for as-of lookups by call time.

    Ticks become validity intervals split per time bucket, the shorter the denser the
    ticks are.  When these are few enough they are broadcast and every transfer finds its
    price by an equi-join on (asset, bucket) without the transfers moving; otherwise a
    union-and-window lookup partitioned by (asset, day) is used.
    """

    def __init__(self, price_ticks: DataFrame, max_broadcast_rows: int = PRICE_INTERVAL_BROADCAST_ROWS):
        from bridgelens.operators.asof import bucket_width, validity_intervals

        self.ticks = price_ticks.where(F.col("price").isNotNull()).select("canonical_id", "timestamp", "id", "price")
        self.bucket_seconds = bucket_width(self.ticks, "canonical_id", "timestamp")
        self.intervals, self.last = validity_intervals(
            self.ticks, "canonical_id", "timestamp", "id", "price", self.bucket_seconds)
        self.broadcastable = self.intervals.count() <= max_broadcast_rows

    def attach(self, df: DataFrame, time: str = "xcall_timestamp") -> DataFrame:
        """Add ``asset_usd_price`` and ``price_timestamp``: the last non-NULL tick of the
        row's canonical asset at or before ``time`` (ties: greatest tick id; zero counts)."""
        from bridgelens.operators.asof import asof_by_intervals

        if self.broadcastable:
            return asof_by_intervals(df, self.intervals, self.last, "canonical_id", time,
                                     "price_timestamp", "asset_usd_price", self.bucket_seconds)
        priced = asof_lookup(
            df, self.ticks, by="canonical_id", left_time=time, right_time="timestamp",
            right_order="id", values=["price"], prefix="_tick_",
        )
        return priced.withColumnRenamed("_tick_price", "asset_usd_price").withColumnRenamed(
            "_tick_timestamp", "price_timestamp"
        )


def price_at_call(current: DataFrame, price_ticks: DataFrame, time: str = "xcall_timestamp") -> DataFrame:
    """``PriceLookup(price_ticks).attach(current, time)``."""
    return PriceLookup(price_ticks).attach(current, time)


def call_amounts(current: DataFrame, assets: DataFrame) -> DataFrame:
    """Transfers with ``decimals`` of the origin token and the sent ``amount`` in whole tokens."""
    dec = asset_decimals_by_canonical(assets)
    with_dec = current.join(
        dec.withColumnRenamed("domain", "origin_domain"), ["canonical_id", "origin_domain"], "left"
    )
    return with_dec.withColumn("amount", scale_amount(uint_text("origin_transacting_amount"), F.col("decimals")))


def with_usd_amount(current: DataFrame, price_ticks: DataFrame, assets: DataFrame) -> DataFrame:
    """Transfers with their ``amount``, tick price at the call and ``usd_amount``."""
    priced = price_at_call(call_amounts(current, assets), price_ticks)
    return priced.withColumn("usd_amount", F.col("amount") * F.col("asset_usd_price"))


def price_transfers(current: DataFrame, price_ticks: DataFrame, assets: DataFrame) -> DataFrame:
    """Price each current transfer at its call: decimals of the origin token, tick price, USD amount."""
    return with_usd_amount(current, price_ticks, assets).select(
        "transfer_id", "canonical_id", "xcall_timestamp", "decimals", "asset_usd_price",
        "price_timestamp", "usd_amount",
    )


# Seconds after which an undelivered transfer is overdue: into the main chain, and elsewhere.
MAIN_DOMAIN, MAIN_LIMIT, OTHER_LIMIT = "6648936", 43_200, 21_600


def time_limit() -> Column:
    return F.when(F.col("destination_domain") == MAIN_DOMAIN, MAIN_LIMIT).otherwise(OTHER_LIMIT)


def stuck_transfers(current: DataFrame, price_ticks: DataFrame, assets: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Transfers not delivered by ``as_of`` although their time limit has passed, with how
    long they are overdue and what they are worth.

    Completed transfers are never stuck, even without an execution time.  Only the open
    ones are priced; those without a price stay in the list.
    """
    age = F.lit(int(as_of.timestamp())) - F.col("xcall_timestamp")
    done = F.coalesce(F.col("status").isin("CompletedFast", "CompletedSlow"), F.lit(False))
    late = current.withColumn("age_seconds", age).withColumn("overdue_seconds", age - time_limit())
    late = late.where(F.col("execute_timestamp").isNull() & ~done & (F.col("overdue_seconds") > 0))
    return with_usd_amount(late.where(F.col("transfer_id").isNotNull()), price_ticks, assets).select(
        "transfer_id", "status", "origin_domain", "destination_domain", "origin_transacting_asset",
        "xcall_timestamp", "age_seconds", "overdue_seconds", "usd_amount", "error_status",
    )


ROUTE = ["origin_domain", "destination_domain"]


def transfer_backlog_hourly(current: DataFrame, price_ticks: DataFrame, assets: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Transfers waiting for delivery at each full hour up to ``as_of``, per route, and how
    many of them were past their time limit.

    A transfer waits from its call until it is executed.  Transfers are first counted by
    the hours in which they begin to wait, become overdue and are delivered.  Delivered
    ones are then repeated for each hour that they waited; those never delivered, whose
    waits grow with the table's age, are summed up along the hours instead.
    """
    last = int(as_of.timestamp()) // 3600
    done = F.coalesce(F.col("status").isin("CompletedFast", "CompletedSlow"), F.lit(False))
    open_ones = current.where(F.col("xcall_timestamp").isNotNull() & (F.col("execute_timestamp").isNotNull() | ~done))
    first, end = F.ceil(F.col("xcall_timestamp") / 3600), F.ceil(F.col("execute_timestamp") / 3600)
    late = F.floor((F.col("xcall_timestamp") + time_limit()) / 3600) + 1
    waits = with_usd_amount(open_ones, price_ticks, assets).select(
        *ROUTE, first.alias("first"), late.alias("late"), F.when(end <= last, end).alias("end"), "usd_amount")
    waits = waits.where((F.col("first") <= last) & (F.col("end").isNull() | (F.col("first") < F.col("end"))))
    waits = waits.groupBy(*ROUTE, "first", "late", "end").agg(
        F.count(F.lit(1)).alias("waiting"), F.coalesce(F.sum("usd_amount"), F.lit(0.0)).alias("usd"))

    overdue = F.col("hour") >= F.col("late")
    delivered = waits.where(F.col("end").isNotNull()).withColumn("hour", F.explode(F.sequence("first", F.col("end") - 1)))
    delivered = delivered.select(
        *ROUTE, "hour", "waiting", F.when(overdue, F.col("waiting")).otherwise(0).alias("overdue"),
        F.col("usd").alias("waiting_usd"), F.when(overdue, F.col("usd")).otherwise(0.0).alias("overdue_usd"))

    none, zero = F.lit(0).cast("long"), F.lit(0.0)
    steps = F.array(
        F.struct(F.col("first").alias("hour"), F.col("waiting"), none.alias("overdue"), F.col("usd").alias("waiting_usd"), zero.alias("overdue_usd")),
        F.struct(F.col("late").alias("hour"), none.alias("waiting"), F.col("waiting").alias("overdue"), zero.alias("waiting_usd"), F.col("usd").alias("overdue_usd")))
    sums = ["waiting", "overdue", "waiting_usd", "overdue_usd"]
    begun = waits.where(F.col("end").isNull()).select(*ROUTE, F.inline(steps)).where(F.col("hour") <= last)
    begun = begun.groupBy(*ROUTE, F.timestamp_seconds(F.col("hour") * 3600).alias("hour")).agg(*[F.sum(c).alias(c) for c in sums])
    so_far = Window.partitionBy(*ROUTE).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    begun = begun.select(*ROUTE, "hour", *[F.sum(c).over(so_far).alias(c) for c in sums], F.timestamp_seconds(F.lit(last * 3600)).alias("_last"))
    undelivered = fill_gaps(begun, ROUTE, "hour", "hour", end="_last")

    both = delivered.withColumn("hour", F.timestamp_seconds(F.col("hour") * 3600)).unionByName(undelivered)
    return both.groupBy("hour", *ROUTE).agg(*[F.sum(c).alias(c) for c in sums])
