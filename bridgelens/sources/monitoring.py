"""Landed monitoring payloads: swap-quote replies and router status polls.

Something else polls the quote service and the routers and lands the raw
HTTP replies; these functions decode them as column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.amounts import HEX_RESULT_PATTERN, hex_uint, uint_text

ROUTER_STATUS_DOC = "struct<lastActiveTimestamp:bigint, lastBidTimestamp:map<string,string>>"


def quote_result(body: str = "body", http_status: str = "http_status"):
    """The ``result`` hex text of a successful JSON-RPC quote reply, else NULL."""
    res = F.get_json_object(F.col(body), "$.result")
    return F.when((F.col(http_status) == 200) & res.rlike(HEX_RESULT_PATTERN), res)


def quote_slippage(quote_responses: DataFrame) -> DataFrame:
    """Decode each reply: ``amount_out`` from hex, ``amount_in`` from text, and
    ``slippage = (1 - out / in) * 100`` (NULL when either is missing or in is 0)."""
    out = hex_uint(quote_result())
    amt_in = uint_text("amount")
    ratio = F.try_divide(out.cast("double"), amt_in.cast("double"))
    return quote_responses.select(
        "domain_id", "asset", "amount", "requested_at",
        amt_in.alias("amount_in"),
        out.alias("amount_out"),
        ((F.lit(1.0) - ratio) * F.lit(100.0)).alias("slippage"),
    )


def quote_probe_coverage(quote_responses: DataFrame, grid_max_rows: int = 100_000) -> DataFrame:
    """Every probe run x pool x trade size, with the number of replies and whether one was usable.

    Runs, pools and sizes are the distinct values of the whole table.  The
    pool x size grid is checked to be small before it is broadcast to the runs.
    """
    from bridgelens.operators.joins import sized_broadcast

    q = quote_responses.withColumn("_ok", quote_result().isNotNull())
    cells = q.groupBy("requested_at", "domain_id", "asset", "amount").agg(
        F.count(F.lit(1)).alias("responses"), F.max("_ok").alias("answered")
    )
    runs = q.select("requested_at").distinct()
    pools = q.select("domain_id", "asset").distinct()
    sizes = q.select("amount").distinct()
    pool_sizes = pools.crossJoin(sized_broadcast(sizes, grid_max_rows))
    grid = runs.crossJoin(sized_broadcast(pool_sizes, grid_max_rows))
    keys = ["requested_at", "domain_id", "asset", "amount"]
    cond = [grid[k].eqNullSafe(cells[k]) for k in keys]
    return grid.join(cells, cond, "left").select(
        *[grid[k] for k in keys],
        F.coalesce(cells["responses"], F.lit(0)).cast("long").alias("responses"),
        F.coalesce(cells["answered"], F.lit(False)).alias("answered"),
    )


def flatten_router_status(router_status: DataFrame) -> DataFrame:
    """One row per bid reported by a successful poll; the ``origin:destination:token`` key is split."""
    doc = F.from_json("body", ROUTER_STATUS_DOC)
    polls = router_status.where(F.col("http_status") == 200).select(
        "router_address", "fetched_at", doc.alias("doc")
    )
    bids = polls.select(
        "router_address", "fetched_at",
        F.col("doc.lastActiveTimestamp").alias("last_active"),
        F.explode(F.col("doc.lastBidTimestamp")).alias("route", "bid"),
    ).withColumn("_parts", F.split("route", ":"))
    return bids.where(F.size("_parts") == 3).select(
        "router_address", "fetched_at", "last_active",
        F.get("_parts", 0).alias("origin_domain"),
        F.get("_parts", 1).alias("destination_domain"),
        F.get("_parts", 2).alias("token_address"),
        F.when(F.col("bid").rlike(r"^[0-9]+\z"), F.col("bid").try_cast("bigint")).alias("last_bid"),
    )
