"""Flows across several bridges: this bridge's transfers beside a second
bridge's feed, and a third-party daily bridge ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.amounts import scale_amount, uint_text
from bridgelens.functions.labels import percent_netted, price_group
from bridgelens.operators.netting import flow_legs
from bridgelens.plans.pricing import curated_name
from bridgelens.plans.transfers import asset_decimals_by_canonical
from bridgelens.sources.registry import chain_names


def native_feed(current: DataFrame, assets: DataFrame, token_symbols: DataFrame, chain_registry: DataFrame) -> DataFrame:
    """This bridge's transfers as ``hour, src, dst, symbol, amount`` (token units).

    Positive origin amounts of any status, at the call hour, scaled by the
    adopted decimals of the destination token.  Rows with an unknown chain
    or unknown decimals are dropped.
    """
    dec = asset_decimals_by_canonical(assets, "adopted_decimal").withColumnRenamed("domain", "destination_domain")
    names = chain_names(chain_registry)
    sym = curated_name(token_symbols).withColumnRenamed("token_address", "destination_local_asset")
    raw = uint_text("origin_transacting_amount")
    t = (
        current.where(raw > 0)
        .join(dec, ["canonical_id", "destination_domain"], "left")
        .join(sym, ["destination_local_asset"], "left")
        .join(names.select(F.col("domain_id").alias("origin_domain"), F.col("chain_name").alias("src")), ["origin_domain"])
        .join(names.select(F.col("domain_id").alias("destination_domain"), F.col("chain_name").alias("dst")), ["destination_domain"])
    )
    return t.where(F.col("decimals").isNotNull()).select(
        F.date_trunc("hour", F.timestamp_seconds("xcall_timestamp")).alias("hour"),
        "src", "dst", F.col("name").alias("symbol"),
        scale_amount(raw, F.col("decimals")).alias("amount"),
    )


def other_feed(other: DataFrame, chain_registry: DataFrame) -> DataFrame:
    """The second bridge's completed transfers as ``hour, src, dst, symbol, amount``.

    The feed has no transaction id, so identical rows are one transfer.
    Chains are named through the registry's chain ids; unknown chains drop.
    """
    names = chain_names(chain_registry).select(F.col("chain_id").cast("string").alias("cid"), "chain_name").distinct()
    done = other.distinct().where(F.lower("status") == "completed")
    return (
        done.join(names.select(F.col("cid").alias("src_chain_id"), F.col("chain_name").alias("src")), ["src_chain_id"])
        .join(names.select(F.col("cid").alias("dest_chain_id"), F.col("chain_name").alias("dst")), ["dest_chain_id"])
        .select(
            F.date_trunc("hour", F.try_to_timestamp("dest_timestamp", F.lit("yyyy-MM-dd HH:mm:ss"))).alias("hour"),
            "src", "dst", F.col("src_symbol").alias("symbol"),
            F.col("dest_stable_amount").try_cast("double").alias("amount"),
        )
    )


def bridge_net_flow(feeds: DataFrame, hourly_prices: DataFrame) -> DataFrame:
    """USD inflow (sent from the chain), outflow (received), volume and net per
    (hour, bridge, chain, price group).  Unpriced rows are dropped."""
    priced = (
        feeds.withColumn("price_group", price_group(F.col("symbol")))
        .join(hourly_prices.select("price_group", "hour", "avg_price"), ["price_group", "hour"])
        .withColumn("usd", F.col("amount") * F.col("avg_price"))
    )
    legs = flow_legs(priced, "src", "dst", "usd", ["hour", "bridge", "price_group"])
    g = legs.groupBy("hour", "bridge", "chain", F.col("price_group").alias("asset_group")).agg(
        F.sum("sent").alias("inflow"), F.sum("received").alias("outflow")
    )
    i, o = F.coalesce("inflow", F.lit(0.0)), F.coalesce("outflow", F.lit(0.0))
    return g.withColumn("volume", i + o).withColumn("net_amount", i - o)


def ledger_net_flow(ledger: DataFrame) -> DataFrame:
    """Daily deposits minus withdrawals and percent netted per (day, chain, bridge, asset).

    Rows need a symbol and a positive USD value; each asset is netted only
    against itself.
    """
    rows = ledger.where(
        F.col("symbol").isNotNull() & (F.col("symbol") != "") & (F.col("usd_value") > 0)
    )
    g = rows.groupBy(
        F.timestamp_seconds("date").alias("day"), "chain", F.col("name").alias("bridge"), F.col("symbol").alias("asset")
    ).agg(
        F.sum(F.when(F.col("tx_type") == "deposit", F.col("usd_value"))).alias("inflow"),
        F.sum(F.when(F.col("tx_type") == "withdraw", F.col("usd_value"))).alias("outflow"),
    ).where(F.col("inflow").isNotNull() | F.col("outflow").isNotNull())
    i, o = F.coalesce("inflow", F.lit(0.0)), F.coalesce("outflow", F.lit(0.0))
    return g.withColumn("net_amount", i - o).withColumn("percent_netted", percent_netted(i, o))


def ledger_netting_means(netflow: DataFrame) -> DataFrame:
    """Each ledger net-flow row with the mean net amount and percent netted of its
    day, its chain and its bridge.

    The means are a few rows each and joined back, so that no task has to hold all rows
    of a busy chain or bridge.
    """
    out = netflow.select("day", "chain", "bridge", "asset", "net_amount", "percent_netted")
    for dim in ("day", "chain", "bridge"):
        means = netflow.groupBy(F.col(dim).alias("_of")).agg(
            F.avg("net_amount").alias(f"avg_net_amount_by_{dim}"), F.avg("percent_netted").alias(f"avg_percent_netted_by_{dim}")
        )
        out = out.join(means, out[dim].eqNullSafe(means["_of"]), "left").drop("_of")
    return out
