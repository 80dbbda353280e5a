"""Full copies of an operational database's tables, with a check of their keys.

Every run writes all copies to a new folder and names it in a pointer file once they
are complete.  Readers follow the newest pointer, so they see the copies of one run, all
of them whole, also while another run writes or after one has stopped half-way.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgelens.session import is_missing_path

# The indexer's tables and the primary key of each.
INDEXER_KEYS: dict[str, tuple[str, ...]] = {
    "transfers": ("transfer_id",),
    "price_ticks": ("id",),
    "assets": ("canonical_id", "domain"),
    "liquidity_events": ("id",),
    "swaps": ("domain", "id"),
    "pools": ("domain", "key"),
    "balance_snapshots": ("asset_canonical_id", "asset_domain", "router_address"),
}


def current_replica(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete run, or None before the first."""
    try:
        rows = spark.read.text(f"{root}/_complete/*").collect()
    except AnalysisException as error:
        if is_missing_path(error):
            return None
        raise  # unreadable pointers must not pass for a missing copy
    return f"{root}/{max(r.value for r in rows)}"


def read_replica(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The newest complete copy of ``table``."""
    folder = current_replica(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no complete copy under {root}")
    return spark.read.parquet(f"{folder}/{table}")


def replicate(tables: Mapping[str, DataFrame], root: str, columns: Mapping[str, Sequence[str]] | None = None) -> None:
    """Copy every table whole: each row as often as it occurs, values unchanged.

    ``columns`` lists the columns to copy of a table, by default all.  A rerun takes the
    place of the copies before it, whose files stay for readers that still use them.
    """
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    for name, table in tables.items():
        chosen = (columns or {}).get(name)
        (table.select(*chosen) if chosen else table).write.parquet(f"{root}/{run}/{name}")
    spark = next(iter(tables.values())).sparkSession
    spark.createDataFrame([(run,)], "value string").coalesce(1).write.text(f"{root}/_complete/{run}")


def key_report(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per table: its rows, its distinct keys, and keys found in more than one row.

    Keys are counted before they are compared, so a key that repeats in many rows is
    reduced where those rows lie.
    """
    found = []
    for name, table in tables.items():
        counts = table.groupBy(*keys[name]).agg(F.count(F.lit(1)).alias("n"))
        found.append(counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"), F.count(F.lit(1)).alias("keys"), F.count_if(F.col("n") > 1).alias("repeated_keys"),
        ).select(F.lit(name).alias("table_name"), "rows", "keys", "repeated_keys"))
    return reduce(DataFrame.unionByName, found)
