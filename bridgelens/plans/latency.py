"""Transfer latency and SLA reporting per status, route and call date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.functions.amounts import uint_text
from bridgelens.sources.registry import chain_names

ROUTE = ["origin_transacting_asset", "origin_domain", "destination_transacting_asset", "destination_domain", "xcall_date"]
GROUP = ["status", *ROUTE]
MAIN_DOMAIN = "6648936"
# SLA limits in seconds: fast transfers, slow transfers into the main chain, slow elsewhere.
FAST_LIMIT, MAIN_SLOW_LIMIT, OTHER_SLOW_LIMIT = 300, 43200, 21600
QUANTILES = (("median", 0.5), ("per10th", 0.1), ("per80th", 0.8), ("per90th", 0.9), ("per95th", 0.95), ("per99th", 0.99))
# The same columns read one boundary lower, as a 1-based index into 101
# sketch boundaries gives them; for reproducing dashboards built that way.
SHIFTED_QUANTILES = (("median", 0.49), ("per10th", 0.09), ("per80th", 0.79), ("per90th", 0.89), ("per95th", 0.94),
                     ("per99th", 0.98))
LOOKBACK_DAYS = 90


def latency_rows(enriched_full: DataFrame, as_of: dt.date, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Enriched transfers called from ``as_of - days`` through ``as_of``, with ttv and ttr."""
    start = int(dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time(), tzinfo=dt.timezone.utc).timestamp())
    end = int(dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc).timestamp())
    return enriched_full.where((F.col("xcall_timestamp") >= start) & (F.col("xcall_timestamp") < end)).select(
        *GROUP, "usd_amount", "normalized_in", "updated_slippage", "error_status",
        (F.col("execute_timestamp") - F.col("xcall_timestamp")).alias("ttv"),
        (F.col("reconcile_timestamp") - F.col("xcall_timestamp")).alias("ttr"),
    )


def _exact_quantile(col: str, p: float):
    # Smallest value with at least p of the non-NULL values at or below it, for groups with
    # few different values: the aggregate keeps a value -> count map per group.
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {col})")


def exact_quantiles(rows: DataFrame, quantiles) -> DataFrame:
    """Per group and quantile: the smallest value with at least that share of the non-NULL
    values at or below it.

    Equal values are counted first and the counts added up in order, so a group with many
    different latencies is sorted on disk if need be and never held whole.
    """
    values = rows.select(*GROUP, F.explode(F.array(*[F.struct(F.lit(m).alias("m"), F.col(m).alias("v")) for m in ("ttv", "ttr")])).alias("x"))
    counts = values.where("x.v is not null").groupBy(*GROUP, F.col("x.m").alias("m"), F.col("x.v").alias("v")).agg(F.count("*").alias("n"))
    group = Window.partitionBy(*GROUP, "m")
    counts = counts.withColumn("below", F.sum("n").over(group.orderBy("v"))).withColumn("all", F.sum("n").over(group))
    return counts.groupBy(*GROUP).agg(*[
        F.min(F.when((F.col("m") == m) & (F.col("below") >= F.ceil(F.col("all") * F.lit(float(p)))), F.col("v"))).cast("long").alias(f"{name}_{m}")
        for m in ("ttv", "ttr") for name, p in quantiles
    ])


def latency_daily(enriched_full: DataFrame, as_of: dt.date, days: int = LOOKBACK_DAYS,
                  quantiles=QUANTILES) -> DataFrame:
    """Counts, bumps, SLA breaches, volume and exact latency quantiles per (status, route, date).

    Bump totals cover the route and date across statuses and are repeated on
    every status row; they are computed on the grouped rows with a window
    over the five route keys.
    """
    rows = latency_rows(enriched_full, as_of, days)
    bumped = (F.col("updated_slippage") > 0) | F.col("error_status").contains("slippage")
    fast = F.col("status") == "CompletedFast"
    slow = F.col("status") == "CompletedSlow"
    to_main = F.col("destination_domain") == MAIN_DOMAIN
    breach_any = (fast & (F.col("ttv") > FAST_LIMIT)) | (to_main & (F.col("ttv") > MAIN_SLOW_LIMIT)) | (
        (F.col("destination_domain") != MAIN_DOMAIN) & (F.col("ttv") > OTHER_SLOW_LIMIT)
    )
    limit = F.when(fast, F.lit(FAST_LIMIT)).when(slow & to_main, F.lit(MAIN_SLOW_LIMIT)).when(
        slow & (F.col("destination_domain") != MAIN_DOMAIN), F.lit(OTHER_SLOW_LIMIT)
    )
    aggs = [
        F.count(F.lit(1)).alias("count"),
        F.count_if(bumped).alias("_bumped_n"),
        F.sum(F.when(bumped, F.col("usd_amount"))).alias("_bumped_usd"),
        F.count_if(breach_any).alias("count_txns_non_sla"),
        F.sum(F.when(F.col("ttv") > limit, F.col("usd_amount")).otherwise(F.lit(0.0))).alias("sum_txns_non_sla"),
        F.sum("usd_amount").alias("total_usd_amount"),
        F.try_sum(uint_text("normalized_in")).alias("sum_normalized_in"),
        F.avg("ttv").alias("avg_ttv"),
        F.max("ttv").alias("max_ttv"),
        F.min("ttv").alias("min_ttv"),
    ]
    g, q = rows.groupBy(*GROUP).agg(*aggs), exact_quantiles(rows, quantiles).withColumnsRenamed({k: f"_{k}" for k in GROUP})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in GROUP]
    g = g.join(q, same, "left").drop(*[f"_{k}" for k in GROUP])
    route = Window.partitionBy(*ROUTE)
    any_null = F.lit(False)
    for k in ROUTE:
        any_null = any_null | F.col(k).isNull()
    g = g.withColumn(
        "count_bumped_transfers", F.when(any_null, F.lit(0)).otherwise(F.sum("_bumped_n").over(route)).cast("long")
    ).withColumn(
        "sum_bumped_transfers", F.when(~any_null, F.sum("_bumped_usd").over(route))
    )
    cols = [
        *GROUP, "count", "count_bumped_transfers", "sum_bumped_transfers", "count_txns_non_sla",
        "sum_txns_non_sla", "total_usd_amount", "sum_normalized_in", "avg_ttv", "max_ttv", "min_ttv",
    ] + [f"{n}_{m}" for m in ("ttv", "ttr") for n, _ in QUANTILES]
    return g.select(*cols)


def latency_quantiles_approx(
    enriched_full: DataFrame, as_of: dt.date, days: int = LOOKBACK_DAYS, accuracy: int = 10000
) -> DataFrame:
    """Latency percentiles from a mergeable sketch (``percentile_approx``).

    Rank error is at most ``1 / accuracy`` of the group size, and each
    reported value occurs in the group; partial sketches merge across tasks,
    so a hot route never gathers its values in one place.
    """
    rows = latency_rows(enriched_full, as_of, days)
    probs = [p for _, p in QUANTILES]
    g = rows.groupBy(*GROUP).agg(
        F.percentile_approx("ttv", probs, accuracy).alias("_ttv"),
        F.percentile_approx("ttr", probs, accuracy).alias("_ttr"),
    )
    cols = [F.get(F.col(f"_{m}"), i).cast("long").alias(f"{n}_{m}") for m in ("ttv", "ttr") for i, (n, _) in enumerate(QUANTILES)]
    return g.select(*GROUP, *cols)


def label_latency(latency: DataFrame, chain_registry: DataFrame, token_dim: DataFrame) -> DataFrame:
    """Latency rows with chain names and token symbols for both ends, from one lookup each."""
    chains = chain_names(chain_registry).select("domain_id", "chain_name")
    sym = token_dim.select("domain", "asset", "asset_name")
    out = (
        latency.join(chains.select(F.col("domain_id").alias("origin_domain"), F.col("chain_name").alias("_oc")),
                     ["origin_domain"], "left")
        .join(chains.select(F.col("domain_id").alias("destination_domain"), F.col("chain_name").alias("_dc")),
              ["destination_domain"], "left")
        .join(sym.select(F.col("domain").alias("origin_domain"), F.col("asset").alias("origin_transacting_asset"),
                         F.col("asset_name").alias("_os")), ["origin_domain", "origin_transacting_asset"], "left")
        .join(sym.select(F.col("domain").alias("destination_domain"),
                         F.col("asset").alias("destination_transacting_asset"), F.col("asset_name").alias("_ds")),
              ["destination_domain", "destination_transacting_asset"], "left")
    )
    return out.select(
        *latency.columns,
        F.coalesce("_oc", "origin_domain").alias("origin_chain"),
        F.coalesce("_dc", "destination_domain").alias("destination_chain"),
        F.coalesce("_os", "origin_transacting_asset").alias("origin_asset_symbol"),
        F.coalesce("_ds", "destination_transacting_asset").alias("destination_asset_symbol"),
    )
