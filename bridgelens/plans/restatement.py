"""Daily volume as it was published, and the days that late transfers have changed since."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.plans.transfers import with_usd_amount
from bridgelens.sources.parts import replace_parts

STATE = ["update_time", "status", "xcall_timestamp", "canonical_id", "origin_domain", "origin_transacting_amount"]


def volume_then_and_now(transfers: DataFrame, price_ticks: DataFrame, assets: DataFrame, closed_at: dt.datetime) -> DataFrame:
    """Completed transfers and their value per UTC call day, as known at ``closed_at``
    and as known now, for the days that had ended by then.

    ``changed_transfers`` counts those that are in one of the two only, or in both with
    another value.  One pass over the change log finds both states of every transfer.
    """
    state = F.struct(*STATE)
    known = F.col("update_time") <= F.lit(closed_at)
    both = transfers.groupBy("transfer_id").agg(F.max(F.when(known, state)).alias("then"), F.max(state).alias("now"))
    rows = both.select("transfer_id", F.inline(F.array(
        *[F.struct(F.lit(name == "now").alias("now"), *[F.col(f"{name}.{c}").alias(c) for c in STATE]) for name in ("then", "now")])))
    rows = rows.where(F.col("status").isin("CompletedFast", "CompletedSlow") & F.col("xcall_timestamp").isNotNull())
    rows = rows.withColumn("day", F.to_date(F.timestamp_seconds("xcall_timestamp")))
    rows = with_usd_amount(rows.where(F.date_add("day", 1).cast("timestamp") <= F.lit(closed_at)), price_ticks, assets)
    each = rows.groupBy("transfer_id", "day").agg(
        F.count_if(~F.col("now")).alias("before"), F.count_if("now").alias("after"),
        F.max(F.when(~F.col("now"), F.col("usd_amount"))).alias("usd_before"), F.max(F.when(F.col("now"), F.col("usd_amount"))).alias("usd_after"))
    differs = (F.col("before") != F.col("after")) | ~F.col("usd_before").eqNullSafe(F.col("usd_after"))
    return each.groupBy("day").agg(
        F.count_if(differs).alias("changed_transfers"), F.sum("before").alias("transfers_before"), F.sum("after").alias("transfers_after"),
        F.coalesce(F.sum("usd_before"), F.lit(0.0)).alias("usd_before"), F.coalesce(F.sum("usd_after"), F.lit(0.0)).alias("usd_after"))


def _published(days: DataFrame, state: str) -> DataFrame:
    rows = days.where(F.col(f"transfers_{state}") > 0)
    return rows.select("day", F.col(f"transfers_{state}").alias("transfers"), F.col(f"usd_{state}").alias("usd_amount"))


def publish(days: DataFrame, folder: str) -> dict:
    """Write the daily volume as first published, a part for each day; returns the table."""
    return replace_parts(_published(days, "before"), None, [], folder, F.col("day"))


def restate(days: DataFrame, table: dict, folder: str) -> dict:
    """The published table with the changed days replaced; all other days keep their files."""
    changed = days.where(F.col("changed_transfers") > 0)
    names = [str(r.day) for r in changed.select("day").collect()]  # days, so never many
    return replace_parts(_published(changed, "after"), table, names, folder, F.col("day"))
