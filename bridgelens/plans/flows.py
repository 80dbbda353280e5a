"""Flow netting of the bridge's own transfers: how much each chain sends
versus receives per bucket, and daily/period statistics of that netting.

Sign convention: ``net_amount = sent - received`` (a chain that sends more
than it receives is positive), except ``netting_grid`` which reports
``received - sent``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.labels import percent_netted
from bridgelens.operators.netting import hourly_legs, net_flow, rebucket

DAILY_WIDTHS = (1, 3, 6, 9, 12, 24)
SUMMARY_WIDTHS = (1, 3, 6, 12, 24)
GRID_LOOKBACKS = (7, 15, 30)


def net_flow_table(edges: DataFrame, hours: int) -> DataFrame:
    """Net USD sent minus received per (bucket ``date``, chain, asset)."""
    return net_flow(edges, hours, by=["asset"]).select("date", "chain", "asset", "net_amount")


def _netted(df: DataFrame) -> DataFrame:
    return df.withColumn("net_amount", F.col("sent") - F.col("received")).withColumn(
        "percent_netted", percent_netted(F.col("sent"), F.col("received"))
    )


def _per_width(width: int, fn, col: str) -> Column:
    return fn(F.when(F.col("width") == width, F.col(col)))


def daily_netting(edges: DataFrame, by: Sequence[str] = (), widths: Sequence[int] = DAILY_WIDTHS) -> DataFrame:
    """Per (day, chain, *by): avg, sample stddev, min and max of bucket net amount
    and percent netted, for each bucket width.  One scan of the edges."""
    b = _netted(rebucket(hourly_legs(edges, by), widths, by))
    aggs = []
    for w in widths:
        for stat, fn in (("avg", F.avg), ("stddev", F.stddev_samp), ("min", F.min), ("max", F.max)):
            for m in ("net_amount", "percent_netted"):
                aggs.append(_per_width(w, fn, m).alias(f"{stat}_{m}_{w}hr"))
    return b.groupBy("day", "chain", *by).agg(*aggs)


def netting_medians(edges: DataFrame, widths: Sequence[int] = DAILY_WIDTHS) -> DataFrame:
    """Per (day, chain): interpolated median of bucket net amount and percent netted per width."""
    b = _netted(rebucket(hourly_legs(edges), widths, []))
    aggs = []
    for w in widths:
        for m in ("net_amount", "percent_netted"):
            aggs.append(_per_width(w, F.median, m).alias(f"median_{m}_{w}hr"))
    return b.groupBy("day", "chain").agg(*aggs)


def _in_days(edges: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    # Compare the bare timestamp with literals so the filter reaches the scan.
    start = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time(), tzinfo=dt.timezone.utc)
    end = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    return edges.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))


def netting_summary(
    edges: DataFrame, as_of: dt.date, days: int = 90, widths: Sequence[int] = SUMMARY_WIDTHS
) -> DataFrame:
    """Per chain: mean bucket net amount and percent netted per width over the last ``days``."""
    b = _netted(rebucket(hourly_legs(_in_days(edges, as_of, days)), widths, []))
    aggs = []
    for w in widths:
        for m in ("net_amount", "percent_netted"):
            aggs.append(_per_width(w, F.avg, m).alias(f"avg_{m}_{w}hr"))
    return b.groupBy("chain").agg(*aggs)


def netting_grid(
    edges: DataFrame,
    as_of: dt.date,
    lookbacks: Sequence[int] = GRID_LOOKBACKS,
    widths: Sequence[int] = SUMMARY_WIDTHS,
) -> DataFrame:
    """Per (chain, asset, lookback, width): statistics of ``received - sent`` per bucket.

    Hourly legs are computed once over the longest lookback; each hour is
    then repeated for every lookback that contains it, and every width.
    """
    hourly = hourly_legs(_in_days(edges, as_of, max(lookbacks)), ["asset"])
    day = F.to_date(F.timestamp_seconds("_h"))
    fits = [F.when(day >= F.lit(as_of - dt.timedelta(days=L)), F.lit(L)) for L in lookbacks]
    hourly = hourly.withColumn("interval_days", F.explode(F.array(*fits))).where(F.col("interval_days").isNotNull())
    b = rebucket(hourly, widths, ["asset", "interval_days"])
    b = b.withColumn("net_amount", F.col("received") - F.col("sent")).withColumn(
        "percent_netted", percent_netted(F.col("received"), F.col("sent"))
    )
    return b.groupBy("chain", "asset", "interval_days", F.col("width").alias("time_bucket")).agg(
        F.avg("net_amount").alias("avg_net_amount"),
        F.stddev_samp("net_amount").alias("stddev_net_amount"),
        F.min("net_amount").alias("min_net_amount"),
        F.max("net_amount").alias("max_net_amount"),
        F.avg("percent_netted").alias("avg_percent_netted"),
    ).withColumn("interval_days", F.col("interval_days").cast("int")).withColumn(
        "time_bucket", F.col("time_bucket").cast("int")
    )
