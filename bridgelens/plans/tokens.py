"""The token dimension and the audits around the token registries.

Tokens are resolved from three sources: the chain registry (names and
decimals per chain), the indexer's asset table (local and adopted
addresses) and a hand-curated symbol list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.operators.latest import latest_per_key
from bridgelens.sources.registry import chain_names, flatten_tokens


def observed_pairs(transfers: DataFrame) -> DataFrame:
    """Distinct (domain, asset) over both ends of the given transfer rows, without NULLs."""
    ends = F.array(
        F.struct(F.col("origin_domain").alias("domain"), F.col("origin_transacting_asset").alias("asset")),
        F.struct(F.col("destination_domain").alias("domain"), F.col("destination_transacting_asset").alias("asset")),
    )
    return (
        transfers.select(F.inline(ends))
        .where(F.col("domain").isNotNull() & F.col("asset").isNotNull())
        .distinct()
    )


def parse_flag(c) -> F.Column:
    """A text truth flag: ``true``/``false`` in any case, anything else NULL."""
    v = F.lower(F.trim(c))
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def curated_symbols(token_symbols: DataFrame) -> DataFrame:
    """One row per token address: the smallest trimmed name (case kept) and that row's xERC20 flag."""
    pick = F.min(
        F.struct(
            F.col("token_name").isNull().alias("no_name"),
            F.trim("token_name").alias("name"),
            parse_flag(F.col("is_xerc20")).alias("flag"),
        )
    )
    return token_symbols.groupBy("token_address").agg(pick.alias("_p")).select(
        "token_address", F.col("_p.name").alias("curated_name"), F.col("_p.flag").alias("is_xerc20")
    )


def asset_rows(assets: DataFrame) -> DataFrame:
    """One asset row per (domain, id): the one with the most decimals, plus the greatest decimal."""
    one = latest_per_key(
        assets, ["domain", "id"],
        [F.col("decimal").desc_nulls_last(), F.col("canonical_id"), F.col("local"), F.col("adopted"),
         F.col("adopted_decimal").desc_nulls_last()],
    )
    return one.select(
        "domain", "id", "canonical_id", "local", "adopted", F.col("decimal").alias("max_decimal")
    )


def token_dimension(
    current: DataFrame, chain_registry: DataFrame, assets: DataFrame, token_symbols: DataFrame
) -> DataFrame:
    """Resolve every token seen in current transfers: chain name, token name,
    decimals, xERC20 flag and local/adopted type."""
    pairs = observed_pairs(current)
    reg = flatten_tokens(chain_registry).select(
        F.col("domain_id").alias("domain"), F.col("asset_id").alias("asset"),
        F.col("asset_symbol").alias("reg_symbol"), F.col("asset_decimals").alias("reg_decimals"),
        "mainnet_equivalent",
    )
    chains = chain_names(chain_registry).select(F.col("domain_id").alias("domain"), F.col("chain_name").alias("domain_name"))
    rows = asset_rows(assets).withColumnRenamed("id", "asset")
    cur = curated_symbols(token_symbols).withColumnRenamed("token_address", "asset")
    d = (
        pairs.join(reg, ["domain", "asset"], "left")
        .join(chains, ["domain"], "left")
        .join(rows, ["domain", "asset"], "left")
        .join(cur, ["asset"], "left")
    )
    name = F.coalesce(F.col("reg_symbol"), F.lower(F.col("curated_name")))
    d = d.withColumn("asset_name", name)
    nxt = F.col("asset_name").startswith("next")
    flag = F.col("is_xerc20")
    has_row = F.col("canonical_id").isNotNull()
    asset_type = (
        F.when((F.col("asset") == F.col("local")) & nxt & (flag == F.lit(False)), F.lit("local"))
        .when((F.col("asset") == F.col("adopted")) & ~nxt, F.lit("adopted"))
        .when(~has_row & nxt & (flag == F.lit(False)), F.lit("local"))
        .when(~has_row & (~nxt | (flag == F.lit(True))), F.lit("adopted"))
    )
    return d.select(
        "domain", "asset", "domain_name", "asset_name",
        F.coalesce(F.col("reg_decimals").cast("double"), F.col("max_decimal")).alias("asset_decimals"),
        F.col("is_xerc20"),
        asset_type.alias("asset_type"),
        "mainnet_equivalent",
    )


def unmapped_tokens(
    transfers: DataFrame, chain_registry: DataFrame, assets: DataFrame, token_symbols: DataFrame
) -> DataFrame:
    """Tokens used in any transfer row that the registry does not know, with what the
    asset table and the curated list say about them."""
    pairs = observed_pairs(transfers)
    reg = flatten_tokens(chain_registry).select(F.col("domain_id").alias("domain"), F.col("asset_id").alias("asset"))
    known = assets.select("domain", F.col("id").alias("asset")).distinct().withColumn("in_assets", F.lit(True))
    cur = curated_symbols(token_symbols).select(F.col("token_address").alias("asset"), "curated_name")
    return (
        pairs.join(reg, ["domain", "asset"], "left_anti")
        .join(known, ["domain", "asset"], "left")
        .join(cur, ["asset"], "left")
        .select("domain", "asset", F.coalesce("in_assets", F.lit(False)).alias("in_assets"), "curated_name")
    )


def asset_table_audit(assets: DataFrame) -> DataFrame:
    """Asset keys (domain, id) listed more than once, and whether their decimals conflict."""
    return (
        assets.groupBy("domain", "id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("decimal").alias("distinct_decimals"),
            F.min("decimal").alias("min_decimal"),
            F.max("decimal").alias("max_decimal"),
        )
        .where(F.col("rows") >= 2)
        .withColumn("conflicting", F.col("distinct_decimals") > 1)
    )


def registry_reconcile(chain_registry: DataFrame, assets: DataFrame) -> DataFrame:
    """Full comparison of registry tokens with the asset table: presence on each side
    and whether decimals agree."""
    reg = flatten_tokens(chain_registry).select(
        F.col("domain_id").alias("domain"), F.col("asset_id").alias("asset"),
        F.col("asset_decimals").alias("registry_decimals"), F.lit(True).alias("in_registry"),
    )
    ast = assets.groupBy("domain", F.col("id").alias("asset")).agg(
        F.max("decimal").alias("asset_decimals")
    ).withColumn("in_assets", F.lit(True))
    both = reg.join(ast, ["domain", "asset"], "full")
    agree = F.when(
        F.col("registry_decimals").isNotNull() & F.col("asset_decimals").isNotNull(),
        F.col("registry_decimals").cast("double") == F.col("asset_decimals"),
    )
    return both.select(
        "domain", "asset",
        F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
        F.coalesce("in_assets", F.lit(False)).alias("in_assets"),
        "registry_decimals", "asset_decimals", agree.alias("decimals_agree"),
    )
