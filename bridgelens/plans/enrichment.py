"""Enriched transfers: names, scaled amounts, caller type, repaired USD price
and first router, plus the views derived from them (edges, fee lines, audits)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.amounts import scale_amount, uint_text
from bridgelens.functions.labels import caller_type, first_router
from bridgelens.functions.time import epoch_date_text
from bridgelens.plans.transfers import PriceLookup
from bridgelens.sources.registry import chain_names

# Token names (lower case, as the token dimension spells them) whose zero
# price is repaired: stablecoins are worth one dollar, ETH-like tokens take
# the latest WETH price.
STABLE_NAMES = ("usdc", "usdt", "dai", "nextusdc", "nextusdt", "nextdai")
ETH_NAMES = ("weth", "eth", "xeth", "nextweth", "nexteth", "nextxeth")
PROXY_NAME = "weth"

ENRICHED_COLUMNS = [
    "transfer_id", "status", "xcall_timestamp", "origin_domain_name", "destination_domain_name",
    "origin_asset_name", "destination_asset_name", "origin_asset_decimals", "destination_asset_decimals",
    "origin_amount", "destination_amount", "caller_type", "asset_usd_price", "usd_amount", "router",
]


def _dim_side(token_dim: DataFrame, side: str) -> DataFrame:
    return token_dim.select(
        F.col("domain").alias(f"{side}_domain"),
        F.col("asset").alias(f"{side}_transacting_asset"),
        F.col("asset_name").alias(f"_{side}_name"),
        F.col("asset_decimals").alias(f"{side}_asset_decimals"),
        F.col("asset_type").alias(f"{side}_asset_type"),
        F.col("is_xerc20").alias(f"is_{side}_asset_xerc20"),
    )


def enrich_transfers_full(
    current: DataFrame,
    price_ticks: DataFrame,
    chain_registry: DataFrame,
    token_dim: DataFrame,
    stable_names: Sequence[str] = STABLE_NAMES,
    eth_names: Sequence[str] = ETH_NAMES,
) -> DataFrame:
    """All current-transfer columns plus the enrichment; row count is preserved.

    Lookups are left joins on keys unique in their dimension, so they never
    add or drop rows.  The zero-price repair needs one global value (the
    newest positive WETH price), computed as a one-row aggregate.
    """
    # One chain lookup joined for both ends: identical subtrees let Spark reuse
    # a single broadcast of it.
    chains = chain_names(chain_registry).select("domain_id", "chain_name")
    oc, dc = chains.alias("oc"), chains.alias("dc")
    t = (
        current.join(_dim_side(token_dim, "origin"), ["origin_domain", "origin_transacting_asset"], "left")
        .join(_dim_side(token_dim, "destination"), ["destination_domain", "destination_transacting_asset"], "left")
        .alias("t")
        .join(oc, F.col("t.origin_domain") == F.col("oc.domain_id"), "left")
        .join(dc, F.col("t.destination_domain") == F.col("dc.domain_id"), "left")
        .select("t.*", F.col("oc.chain_name").alias("_o_chain"), F.col("dc.chain_name").alias("_d_chain"))
    )
    t = t.select(
        "*",
        F.coalesce("_o_chain", "origin_domain").alias("origin_domain_name"),
        F.coalesce("_d_chain", "destination_domain").alias("destination_domain_name"),
        F.coalesce("_origin_name", "_destination_name", "origin_transacting_asset").alias("origin_asset_name"),
        F.coalesce("_destination_name", "_origin_name", "destination_transacting_asset").alias("destination_asset_name"),
        scale_amount(uint_text("origin_transacting_amount"), F.col("origin_asset_decimals")).alias("origin_amount"),
        scale_amount(uint_text("destination_transacting_amount"), F.col("destination_asset_decimals")).alias("destination_amount"),
        caller_type("xcall_caller", "xcall_tx_origin").alias("caller_type"),
        first_router("routers").alias("router"),
        epoch_date_text("xcall_timestamp").alias("xcall_date"),
    ).drop("_o_chain", "_d_chain", "_origin_name", "_destination_name")
    prices = PriceLookup(price_ticks)
    priced = prices.attach(t).withColumnRenamed("asset_usd_price", "tick_price")

    # The proxy needs tick prices of WETH-bound calls only: price that subset
    # on its own instead of re-running the full lookup for one value.
    weth = t.where(F.col("destination_asset_name") == PROXY_NAME).select("transfer_id", "canonical_id", "xcall_timestamp")
    proxy = (
        prices.attach(weth)
        .where(F.col("asset_usd_price") > 0)
        .agg(F.max_by("asset_usd_price", F.struct("xcall_timestamp", "transfer_id")).alias("eth_price"))
    )
    names = [F.col("origin_asset_name"), F.col("destination_asset_name")]
    is_stable = names[0].isin(*stable_names) | names[1].isin(*stable_names)
    is_eth = names[0].isin(*eth_names) | names[1].isin(*eth_names)
    # proxy has exactly one row, so this join neither adds nor drops rows.
    out = priced.crossJoin(F.broadcast(proxy)).withColumn(
        "asset_usd_price",
        F.when((F.col("tick_price") == 0) & is_stable, F.lit(1.0))
        .when((F.col("tick_price") == 0) & is_eth, F.col("eth_price"))
        .otherwise(F.col("tick_price")),
    )
    return out.withColumnRenamed("eth_price", "ETH_price").withColumn(
        "usd_amount", F.col("destination_amount") * F.col("asset_usd_price")
    )


def enriched_view(enriched_full: DataFrame) -> DataFrame:
    """The published columns of the enriched transfer table."""
    return enriched_full.select(*ENRICHED_COLUMNS)


def flow_edges(enriched_full: DataFrame) -> DataFrame:
    """Timed, weighted edges between chains: one per transfer, valued in USD."""
    return enriched_full.select(
        "transfer_id",
        F.timestamp_seconds("xcall_timestamp").alias("ts"),
        F.col("origin_domain_name").alias("src"),
        F.col("destination_domain_name").alias("dst"),
        F.col("destination_asset_name").alias("asset"),
        F.col("usd_amount").alias("amount"),
    )


def relayer_fee_lines(current: DataFrame, token_dim: DataFrame) -> DataFrame:
    """The first two relayer fee entries of each transfer (document order), named and scaled."""
    fees = F.from_json("relayer_fees", "map<string,string>")
    lines = current.select(
        "transfer_id", "origin_domain",
        F.posexplode(F.slice(F.map_entries(fees), 1, 2)).alias("_pos", "_e"),
    )
    dim = token_dim.select(
        F.col("domain").alias("origin_domain"), F.col("asset").alias("fee_token"),
        F.col("asset_name").alias("fee_token_name"), F.col("asset_decimals").alias("_dec"),
    )
    lines = lines.select(
        "transfer_id", "origin_domain",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_e.key").alias("fee_token"),
        uint_text(F.col("_e.value")).alias("fee_amount_raw"),
    )
    return lines.join(dim, ["origin_domain", "fee_token"], "left").select(
        "transfer_id", "position", "fee_token", "fee_amount_raw", "fee_token_name",
        scale_amount(F.col("fee_amount_raw"), F.col("_dec")).alias("fee_amount"),
    )


def enrichment_amount_audit(enriched_full: DataFrame) -> DataFrame:
    """Raw, scaled and USD totals per token pair, with counts of unscaled and unpriced transfers."""
    keys = ["origin_domain", "origin_transacting_asset", "destination_domain", "destination_transacting_asset"]
    price = F.col("asset_usd_price")
    return enriched_full.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.try_sum(uint_text("origin_transacting_amount")).alias("raw_total"),
        F.sum("origin_amount").alias("scaled_total"),
        F.sum("usd_amount").alias("usd_total"),
        F.count_if(F.col("origin_amount").isNull()).alias("unscaled"),
        F.count_if(price.isNull() | (price == 0)).alias("unpriced"),
    )
