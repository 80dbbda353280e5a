"""Volume rollups of enriched transfers and daily transfer metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.functions.amounts import uint_text
from bridgelens.functions.labels import router_text

VOLUME_KEYS = ["status", "xcall_date", "origin_domain", "destination_domain", "router", "origin_transacting_asset"]


def _volume_aggs():
    return [
        F.try_sum(uint_text("origin_transacting_amount")).alias("volume"),
        F.avg("asset_usd_price").alias("avg_price"),
        F.sum("usd_amount").alias("usd_volume"),
    ]


def daily_volume(enriched_full: DataFrame) -> DataFrame:
    """Raw and USD volume per (status, date, route, router text, origin asset), with a stable id.

    The id numbers rows 1..n in key order without a global single-task
    window: rows are numbered within each (status, date) and offset by the
    row counts of the (status, date) groups before it, computed on a small
    per-group table.  That table comes from the same grouping, whose shuffle Spark
    runs once for both.
    """
    g = enriched_full.withColumn("router", router_text("routers")).groupBy(*VOLUME_KEYS).agg(*_volume_aggs())
    head = ["status", "xcall_date"]
    counts = g.groupBy(*head).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(c).asc_nulls_first() for c in head]
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")
    cond = [g[c].eqNullSafe(offsets[c]) for c in head]
    within = Window.partitionBy(*head).orderBy(*[F.col(c).asc_nulls_first() for c in VOLUME_KEYS[2:]])
    joined = g.join(offsets, cond, "left").select(g["*"], offsets["_offset"])
    return joined.withColumn("id", (F.col("_offset") + F.row_number().over(within)).cast("long")).drop("_offset")


def hourly_volume(enriched_full: DataFrame) -> DataFrame:
    """Raw and USD volume and transfer count per (hour, status, route, router text, origin asset)."""
    keys = ["hour", "status", "origin_domain", "destination_domain", "router", "origin_transacting_asset"]
    return (
        enriched_full.withColumn("router", router_text("routers"))
        .withColumn("hour", F.date_trunc("hour", F.timestamp_seconds("xcall_timestamp")))
        .groupBy(*keys)
        .agg(*_volume_aggs(), F.count(F.lit(1)).alias("transfers"))
    )


def transfer_metrics_daily(current: DataFrame) -> DataFrame:
    """Daily counts, distinct senders and mean call-to-execute latency per completed path,
    per route and overall (both domains NULL), in one grouping-sets aggregate."""
    path = F.when(F.col("status") == "CompletedFast", F.lit("fast")).when(F.col("status") == "CompletedSlow", F.lit("slow"))
    t = current.select(
        F.to_date(F.timestamp_seconds("xcall_timestamp")).alias("day"),
        path.alias("path"),
        "origin_domain", "destination_domain",
        F.lower("xcall_tx_origin").alias("sender"),
        (F.col("execute_timestamp") - F.col("xcall_timestamp")).alias("ttv"),
    ).where(F.col("path").isNotNull())
    day, p, o, d = F.col("day"), F.col("path"), F.col("origin_domain"), F.col("destination_domain")
    return t.groupingSets([[day, p, o, d], [day, p]], day, p, o, d).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_distinct("sender").alias("unique_senders"),
        F.avg("ttv").alias("avg_ttv"),
    )


def transfer_metrics_weekly(current: DataFrame) -> DataFrame:
    """Weekly counts, distinct senders, zero amounts and mean latencies by path, per route
    and overall (both domains NULL), over transfers of every status.

    Weeks start on Monday, UTC.  Fast and slow columns cover completed transfers only.
    """
    seconds = {"ttv": "execute_timestamp", "ttr": "reconcile_timestamp"}
    t = current.select(
        F.to_date(F.date_trunc("week", F.timestamp_seconds("xcall_timestamp"))).alias("week"),
        "origin_domain", "destination_domain", "status",
        F.lower("xcall_tx_origin").alias("sender"),
        F.col("origin_transacting_amount").rlike(r"^0+\z").alias("zero"),
        *[(F.col(c) - F.col("xcall_timestamp")).alias(n) for n, c in seconds.items()],
    )
    paths = {"fast": F.col("status") == "CompletedFast", "slow": F.col("status") == "CompletedSlow"}
    week, o, d = F.col("week"), F.col("origin_domain"), F.col("destination_domain")
    found = t.groupingSets([[week, o, d], [week]], week, o, d).agg(
        F.when(F.grouping("origin_domain") == 1, F.lit("overall")).otherwise(F.lit("route")).alias("scope"),
        F.count(F.lit(1)).alias("transfers"),
        F.count_distinct("sender").alias("unique_senders"),
        F.count_if("zero").alias("zero_amount_transfers"),
        *[F.count_if(path).alias(f"{name}_transfers") for name, path in paths.items()],
        *[F.avg(F.when(path, F.col(n))).alias(f"{name}_avg_{n}") for name, path in paths.items() for n in seconds],
    )
    return found.select("week", "scope", "origin_domain", "destination_domain", *found.columns[4:])


def unique_senders_approx(current: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct senders (case-insensitive) per (day, route), from HyperLogLog sketches of 2^log_buckets buckets."""
    return current.groupBy(
        F.to_date(F.timestamp_seconds("xcall_timestamp")).alias("day"), "origin_domain", "destination_domain"
    ).agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.lower("xcall_tx_origin"), log_buckets)).alias("senders"))
