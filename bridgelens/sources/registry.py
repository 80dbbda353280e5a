"""Landed chain-registry documents, parsed once at the boundary.

Each landed row holds one JSON chain object.  The newest document per
domain wins; chains and their token maps are flattened into tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.operators.joins import patch_dimension
from bridgelens.operators.latest import latest_per_key

CHAIN_DOC = (
    "struct<name:string, chainId:bigint, domainId:string, "
    "nativeCurrency:struct<name:string, symbol:string, decimals:int>, "
    "assetId:map<string, struct<name:string, symbol:string, decimals:int, mainnetEquivalent:string>>>"
)


def latest_registry(chain_registry: DataFrame) -> DataFrame:
    """Parsed documents, one per domainId: the greatest ``fetched_at`` (ties: greatest payload text).

    Payloads that are not JSON objects or lack a domainId are dropped.
    Columns: ``domain_id, fetched_at, doc``.
    """
    parsed = chain_registry.select(
        "fetched_at", "payload", F.from_json("payload", CHAIN_DOC).alias("doc")
    ).where(F.col("doc.domainId").isNotNull())
    latest = latest_per_key(
        parsed.withColumn("domain_id", F.col("doc.domainId")),
        ["domain_id"],
        [F.col("fetched_at").desc(), F.col("payload").desc()],
    )
    return latest.select("domain_id", "fetched_at", "doc")


def flatten_chains(chain_registry: DataFrame) -> DataFrame:
    """One row per chain: name, chain id and native currency columns."""
    docs = latest_registry(chain_registry)
    return docs.select(
        "domain_id",
        F.col("doc.name").alias("chain_name"),
        F.col("doc.chainId").alias("chain_id"),
        F.col("doc.nativeCurrency.name").alias("native_name"),
        F.col("doc.nativeCurrency.symbol").alias("native_symbol"),
        F.col("doc.nativeCurrency.decimals").alias("native_decimals"),
        "fetched_at",
    )


def flatten_tokens(chain_registry: DataFrame) -> DataFrame:
    """One row per (domain, token) of each chain's asset map: the staged token table.

    Token addresses are lower-cased; of two keys differing only in case the
    one sorting first is kept.  Names, symbols and mainnet equivalents are
    lower-cased; missing fields stay NULL.
    """
    docs = latest_registry(chain_registry)
    entries = docs.select(
        "domain_id",
        F.col("doc.name").alias("chain_name"),
        F.explode(F.col("doc.assetId")).alias("raw_key", "entry"),
    ).withColumn("asset_id", F.lower("raw_key"))
    one = latest_per_key(entries, ["domain_id", "asset_id"], [F.col("raw_key").asc()])
    return one.select(
        "domain_id",
        "chain_name",
        "asset_id",
        F.lower("entry.name").alias("asset_name"),
        F.lower("entry.symbol").alias("asset_symbol"),
        F.col("entry.decimals").alias("asset_decimals"),
        F.lower("entry.mainnetEquivalent").alias("mainnet_equivalent"),
    )


def chain_names(chain_registry: DataFrame) -> DataFrame:
    """``domain_id, chain_name, chain_id`` lookup from the newest registry documents."""
    return flatten_chains(chain_registry).select("domain_id", "chain_name", "chain_id")


# Chains that neither list holds: chain id and name.
EXTRA_CHAINS = ((728126428, "tron"),)


def chain_dimension(chain_list: DataFrame, chain_registry: DataFrame, extra: Sequence[tuple[int, str]] = EXTRA_CHAINS) -> DataFrame:
    """One row per chain of the public list, under the registry's name where it has one.

    Of several names in one source the smallest is taken.  ``extra`` rows replace listed
    ones of the same chain.
    """
    listed = chain_list.groupBy("chain_id").agg(F.min("name").alias("name"))
    named = chain_names(chain_registry).groupBy("chain_id").agg(F.min("chain_name").alias("name"))
    added = chain_list.sparkSession.createDataFrame(list(extra), "chain_id long, name string")
    return patch_dimension(listed, named, "chain_id", ["name"], added)
