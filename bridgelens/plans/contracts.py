"""Who built the contracts that call the bridge, and what they bring in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.functions.amounts import rebase_amount, scale_amount, uint_text
from bridgelens.operators.latest import latest_per_key
from bridgelens.plans.transfers import asset_decimals_by_canonical

DETAILS = ["contract_name", "contract_author", "chain", "description"]


def caller_contracts(mapping_contracts: DataFrame) -> DataFrame:
    """One row per caller address in lower case, as ``caller``.

    The sheet is kept by hand and lists some callers again in another case, under
    another name or without one; the first row by name, author, chain and description
    is taken, NULL first.
    """
    rows = mapping_contracts.select(F.lower("xcall_caller").alias("caller"), *DETAILS).where("caller is not null")
    return latest_per_key(rows, ["caller"], [F.col(c).asc_nulls_first() for c in DETAILS])


def with_contracts(transfers: DataFrame, mapping_contracts: DataFrame) -> DataFrame:
    """Transfers with the DETAILS of their caller's contract; none is added or dropped."""
    contracts = caller_contracts(mapping_contracts)
    return transfers.join(contracts, F.lower(transfers["xcall_caller"]) == contracts["caller"], "left").drop("caller")


def transfer_contract_details(enriched_full: DataFrame, mapping_contracts: DataFrame, assets: DataFrame) -> DataFrame:
    """The calling contract of each current transfer, and its bridged and normalised amounts.

    ``bridged_amount`` is in token units of the asset on the origin chain;
    ``normalized_out`` restates what arrived at 18 decimals.  Each is NULL if its
    decimals are unknown or its text is no integer of at most 38 digits.
    """
    decimals = asset_decimals_by_canonical(assets).select(
        "canonical_id", F.col("domain").alias("origin_domain"), F.col("decimals").alias("_bridged_decimals"))
    rows = with_contracts(enriched_full, mapping_contracts).join(decimals, ["canonical_id", "origin_domain"], "left")
    return rows.select(
        "transfer_id", "xcall_caller", "contract_name", "contract_author",
        F.col("chain").alias("contract_chain"), F.col("description").alias("contract_description"),
        scale_amount(uint_text("bridged_amt"), F.col("_bridged_decimals")).alias("bridged_amount"),
        rebase_amount(uint_text("destination_transacting_amount"), F.col("destination_asset_decimals")).alias("normalized_out"),
    )


def integrator_volume(enriched_full: DataFrame, mapping_contracts: DataFrame) -> DataFrame:
    """Daily transfers, distinct senders and USD volume per contract name, with its share
    of the day's volume.  Callers that are not listed form one group a day."""
    day = F.to_date(F.timestamp_seconds("xcall_timestamp")).alias("day")
    found = with_contracts(enriched_full, mapping_contracts).groupBy(day, "contract_name").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_distinct(F.lower("xcall_tx_origin")).alias("senders"),
        F.sum("usd_amount").alias("usd_volume"),
    )
    # A day has one row per contract name here, however many transfers it had.
    return found.withColumn("usd_share", F.try_divide("usd_volume", F.sum("usd_volume").over(Window.partitionBy("day"))))
