"""Swap-quote slippage for charts, and transfer path coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.operators.asof import asof_lookup
from bridgelens.operators.joins import label
from bridgelens.sources.monitoring import flatten_router_status
from bridgelens.sources.registry import chain_names


def slippage_curve(history: DataFrame, chain_registry: DataFrame) -> DataFrame:
    """History rows labelled for charts: size in whole tokens (18 decimals), chain name, time text."""
    chains = chain_names(chain_registry)
    named = label(history, "domain_id", chains, "domain_id", "chain_name", "chain_name", fallback="domain_id")
    return named.select(
        "row_hash", "domain_id", "chain_name",
        F.when(F.col("amount").rlike(r"^[0-9]+\z"), F.col("amount").try_cast("double") / F.lit(1e18)).alias("amount_eth"),
        "slippage",
        F.date_format("requested_at", "yyyy-MM-dd HH:mm:ss").alias("timestamp_time"),
    )


def pathway_coverage(router_status: DataFrame, current: DataFrame) -> DataFrame:
    """Possible, working and skipped transfer paths per (origin, destination, token).

    A path is *possible* when some router has bid on it (its status poll
    lists the origin:destination:token key), *working* when a completed
    transfer used it (destination local or transacting token), and
    *skipped* when it is possible but unused.  Transfers on paths no router
    bids on are listed too, as working but not possible.
    """
    bids = flatten_router_status(router_status).groupBy("origin_domain", "destination_domain", "token_address").agg(
        F.count_distinct("router_address").alias("routers"), F.max("last_bid").alias("last_bid")
    )
    done = current.where(F.col("status").isin("CompletedFast", "CompletedSlow"))
    used = done.select(
        "origin_domain", "destination_domain", "xcall_timestamp",
        F.explode(F.array_distinct(F.array("destination_local_asset", "destination_transacting_asset"))).alias("token_address"),
    ).where(F.col("token_address").isNotNull()).groupBy("origin_domain", "destination_domain", "token_address").agg(
        F.count(F.lit(1)).alias("transfers"), F.max("xcall_timestamp").alias("last_transfer")
    )
    keys = ["origin_domain", "destination_domain", "token_address"]
    j = bids.join(used, keys, "full")
    possible = F.col("routers").isNotNull()
    working = F.coalesce(F.col("transfers"), F.lit(0)) > 0
    return j.select(
        *keys,
        F.coalesce("routers", F.lit(0)).cast("long").alias("routers"),
        F.coalesce("transfers", F.lit(0)).cast("long").alias("transfers"),
        "last_bid", "last_transfer",
        possible.alias("possible"), working.alias("working"), (possible & ~working).alias("skipped"),
    )


REQUEST = ["quoted_at", "aggregator", "from_chain_id", "to_chain_id", "from_symbol", "to_symbol", "amount_in"]
HOME_BRIDGE = "native"


def uses_bridge(used_bridges, name: str):
    """Whether a comma-separated list of bridge names holds ``name``, in any case."""
    return F.exists(F.split(F.lower(used_bridges), ","), lambda b: F.trim(b) == name.lower())


def rank_routes(aggregator_quotes: DataFrame, home: str = HOME_BRIDGE, value: str = "received_usd") -> DataFrame:
    """What an aggregator offered for each request: its best route beside this bridge's.

    Routes are ranked by ``value``, the greatest first; routes worth the same share a
    rank, and the one with the smallest quote id stands for them.  Routes without a
    value count in ``routes`` only.  A route is this bridge's if ``home`` is among the
    bridges it uses.  ``home_`` columns are NULL if no such route has a value.
    ``home_gap_usd`` is what the best route pays more.
    """
    request = Window.partitionBy(*REQUEST)
    valued = F.col(value).isNotNull()
    ranked = aggregator_quotes.withColumn("_rank", F.when(valued, F.rank().over(request.orderBy(F.col(value).desc_nulls_last()))))
    route = F.struct("_rank", "quote_id", "used_bridges", F.col(value).alias("_value"), "amount_out")
    ours = F.coalesce(uses_bridge(F.col("used_bridges"), home), F.lit(False))
    found = ranked.groupBy(*REQUEST).agg(
        F.count(F.lit(1)).alias("routes"),
        F.count_if(valued).alias("valued_routes"),
        F.min(F.when(valued, route)).alias("_best"),
        F.min(F.when(valued & ours, route)).alias("_home"),
    )
    return found.select(
        *REQUEST, "routes", "valued_routes",
        F.col("_best.quote_id").alias("best_quote_id"), F.col("_best.used_bridges").alias("best_bridges"), F.col("_best._value").alias("best_usd"),
        F.col("_home.quote_id").alias("home_quote_id"), F.col("_home._value").alias("home_usd"), F.col("_home._rank").alias("home_rank"),
        (F.col("_best._value") - F.col("_home._value")).alias("home_gap_usd"),
    )


def quote_accuracy(swaps: DataFrame, pools: DataFrame, history: DataFrame) -> DataFrame:
    """Slippage of each pool trade beside what the latest monitored quote promised.

    The latest quote run for the trade's chain and sold token (in any case) counts, and
    of its sizes the smallest that covers the trade; the quoted columns are NULL if the
    trade is larger than all of them.  Trades before the first quote are left out.
    """
    def market(domain, token):
        return F.when(F.col(domain).isNotNull() & token.isNotNull(), F.struct(F.col(domain).alias("domain"), F.lower(token).alias("token")))

    tokens = pools.groupBy("domain", F.col("key").alias("pool_id")).agg(F.max("pooled_tokens").alias("_tokens"))
    sold = F.get(F.from_json("_tokens", "array<string>"), F.col("sold_id").cast("int"))
    trades = swaps.where((F.col("tokens_sold") > 0) & F.col("tokens_bought").isNotNull()).join(tokens, ["domain", "pool_id"])
    trades = trades.select("id", "domain", "pool_id", sold.alias("sold_token"), "tokens_sold", "tokens_bought", "timestamp")

    # Greater slippage first among equal sizes.
    offer = F.struct((F.col("amount").cast("double") / F.lit(1e18)).alias("size"), (-F.col("slippage")).alias("gain"))
    runs = history.where(F.col("slippage").isNotNull()).groupBy(market("domain_id", F.col("asset")).alias("_market"), "requested_at").agg(
        F.sort_array(F.collect_set(offer)).alias("offers"))
    # Trades are timed in whole seconds: a quote counts from the next full one.
    runs = runs.withColumn("_from", F.ceil(F.unix_micros("requested_at") / 1_000_000))
    found = asof_lookup(trades.withColumn("_market", market("domain", F.col("sold_token"))), runs, by="_market", left_time="timestamp",
                        right_time="_from", right_order="requested_at", values=["requested_at", "offers"], prefix="_run_")
    fitting = F.get(F.filter("_run_offers", lambda o: o["size"] >= F.col("tokens_sold")), 0)
    return found.where(F.col("_run_requested_at").isNotNull()).withColumn("_offer", fitting).select(
        "id", "domain", "pool_id", "sold_token", "tokens_sold",
        ((1 - F.col("tokens_bought") / F.col("tokens_sold")) * 100).alias("slippage"),
        F.col("_run_requested_at").alias("quoted_at"), F.col("_offer.size").alias("quoted_size"), (-F.col("_offer.gain")).alias("quoted_slippage"),
    )
