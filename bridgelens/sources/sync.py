"""Incremental sync of the transfer change log into a current-state table.

Each run takes the change-log rows newer than the saved cursor (the
greatest ``update_time`` merged so far) and merges them into the table (newest
version of each transfer wins), which is kept in parts by call date.  Only dates with
changes are written anew.  The cursor file describes the new table and is written
once that is complete, so a run stopped midway is simply repeated.  The table being
read is never overwritten.  Amount texts that cannot be held as 38-digit
integers are written to a quarantine table beside it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgelens.functions.amounts import UINT_PATTERN
from bridgelens.session import is_missing_path
from bridgelens.sources.parts import merge_rows, read_parts
from bridgelens.sources.tables import TRANSFERS

AMOUNT_COLUMNS = ["origin_transacting_amount", "destination_transacting_amount", "bridged_amt", "normalized_in"]


def call_date() -> Column:
    return F.to_date(F.timestamp_seconds("xcall_timestamp"))


def amount_rejects(transfers: DataFrame) -> DataFrame:
    """One row per transfer version and amount column whose non-NULL text is not 1-38 digits."""
    stacked = transfers.select(
        "transfer_id", "update_time",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in AMOUNT_COLUMNS])),
    )
    return stacked.where(F.col("raw_value").isNotNull() & ~F.col("raw_value").rlike(UINT_PATTERN)).distinct()


def _read_state(spark: SparkSession, root: str) -> dict:
    try:
        rows = spark.read.text(f"{root}/_cursor/*").collect()
    except AnalysisException as error:
        if is_missing_path(error):
            return {"version": 0, "cursor": None, "table": None}
        raise  # an unreadable cursor must not start the table anew
    states = [json.loads(r.value) for r in rows]
    return max(states, key=lambda s: s["version"]) if states else {"version": 0, "cursor": None, "table": None}


def _write_state(spark: SparkSession, root: str, state: dict) -> None:
    spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1).write.text(
        f"{root}/_cursor/{state['version']:012d}-{uuid.uuid4().hex}"
    )


def sync_transfers(spark: SparkSession, changes: DataFrame, root: str, restart: bool = False) -> dict | None:
    """Run one sync step into ``root``; returns the description of the current table.

    Rows with ``update_time`` greater than the saved cursor are merged into the dates
    they touch; the cursor file is added only once these are complete, so a stopped run
    leaves an unused folder and is simply run again.  With nothing new, the table stays
    as it is.  With ``restart`` the table is built anew from all changes, and later
    steps go on from there.
    """
    state = _read_state(spark, root)
    if restart:
        state = {**state, "cursor": None, "table": None}
    new = changes if state["cursor"] is None else changes.where(
        F.col("update_time") > F.timestamp_micros(F.lit(state["cursor"]))
    )
    top = new.agg(F.max(F.unix_micros("update_time")).alias("c")).collect()[0]["c"]
    if top is None:
        return state["table"]
    version = state["version"] + 1
    order = [F.col("update_time").desc(), F.col("status").desc_nulls_last()]
    # Dealt by key first, so that whole rows are ordered once and in small parts.
    dealt = new.select(*[f.name for f in TRANSFERS.fields]).repartition("transfer_id")
    folder = f"{root}/v{version:06d}-{uuid.uuid4().hex}"
    table, _ = merge_rows(dealt, state["table"], ["transfer_id"], folder, call_date(), order, moving=True)
    amount_rejects(new).write.parquet(f"{root}/quarantine/v{version:06d}-{uuid.uuid4().hex}")
    _write_state(spark, root, {"version": version, "cursor": int(top), "table": table})
    return table


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """All amount rejects found by the runs under ``root``."""
    return spark.read.parquet(f"{root}/quarantine/*")


def read_synced(spark: SparkSession, table: dict) -> DataFrame:
    return read_parts(spark, table).withColumn("xcall_date", call_date())
