"""Declared schemas of the input tables and a reader that applies them.

Every source is read with an explicit ``StructType`` so that a drifted file
fails loudly instead of silently changing types, and so that Catalyst can
prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, B, I, TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRANSFERS = _schema(
    ("transfer_id", S), ("status", S), ("origin_domain", S), ("destination_domain", S),
    ("canonical_id", S), ("origin_transacting_asset", S), ("destination_transacting_asset", S),
    ("destination_local_asset", S), ("origin_transacting_amount", S),
    ("destination_transacting_amount", S), ("bridged_amt", S), ("normalized_in", S),
    ("routers", S), ("relayer_fees", S), ("xcall_caller", S), ("xcall_tx_origin", S),
    ("error_status", S), ("xcall_timestamp", L), ("execute_timestamp", L),
    ("reconcile_timestamp", L), ("updated_slippage", D), ("update_time", TS),
)
PRICE_TICKS = _schema(("id", L), ("canonical_id", S), ("canonical_domain", S), ("timestamp", L), ("price", D))
LIQUIDITY_EVENTS = _schema(
    ("id", S), ("router", S), ("domain", S), ("asset", S), ("event", S), ("amount", D),
    ("balance", D), ("nonce", D), ("timestamp", L), ("transaction_hash", S), ("block_number", L),
)
QUOTE_RESPONSES = _schema(
    ("domain_id", S), ("asset", S), ("amount", S), ("requested_at", TS), ("http_status", I), ("body", S)
)
ROUTER_STATUS = _schema(("router_address", S), ("fetched_at", TS), ("http_status", I), ("body", S))
OTHER_BRIDGE_TRANSFERS = _schema(
    ("src_chain_id", S), ("dest_chain_id", S), ("src_symbol", S), ("dest_stable_symbol", S),
    ("dest_stable_amount", S), ("dest_timestamp", S), ("status", S),
)
BRIDGE_LEDGER = _schema(("date", L), ("chain", S), ("symbol", S), ("tx_type", S), ("name", S), ("usd_value", D))
ASSETS = _schema(
    ("canonical_id", S), ("canonical_domain", S), ("domain", S), ("id", S), ("key", S),
    ("local", S), ("adopted", S), ("decimal", D), ("adopted_decimal", D),
)
TOKEN_SYMBOLS = _schema(("mixed_address", S), ("token_address", S), ("token_name", S), ("is_xerc20", S))
CHAIN_REGISTRY = _schema(("fetched_at", TS), ("payload", S))
POOLS = _schema(
    ("key", S), ("domain", S), ("lp_token", S), ("pooled_tokens", S),
    ("pool_token_decimals", S), ("balances", S), ("is_active", B),
)
BALANCE_SNAPSHOTS = _schema(
    ("asset_canonical_id", S), ("asset_domain", S), ("router_address", S), ("balance", D),
    ("fees_earned", D), ("locked", D), ("supplied", D), ("removed", D), ("snapshot_time", TS),
)
SWAPS = _schema(
    ("id", L), ("domain", S), ("pool_id", S), ("buyer", S), ("sold_id", L), ("bought_id", L),
    ("tokens_sold", D), ("tokens_bought", D), ("fee", D), ("balances", S), ("timestamp", L),
)
AGGREGATOR_QUOTES = _schema(
    ("quote_id", L), ("quoted_at", TS), ("aggregator", S), ("from_chain_id", L), ("to_chain_id", L),
    ("from_symbol", S), ("to_symbol", S), ("amount_in", S), ("amount_out", S), ("output_usd", D),
    ("gas_usd", D), ("received_usd", D), ("used_bridges", S),
)
MAPPING_CONTRACTS = _schema(
    ("xcall_caller", S), ("contract_name", S), ("contract_author", S), ("chain", S), ("description", S),
)
CHAIN_LIST = _schema(("chain_id", L), ("name", S))

SCHEMAS: dict[str, T.StructType] = {
    "transfers": TRANSFERS,
    "price_ticks": PRICE_TICKS,
    "liquidity_events": LIQUIDITY_EVENTS,
    "quote_responses": QUOTE_RESPONSES,
    "router_status": ROUTER_STATUS,
    "other_bridge_transfers": OTHER_BRIDGE_TRANSFERS,
    "bridge_ledger": BRIDGE_LEDGER,
    "assets": ASSETS,
    "token_symbols": TOKEN_SYMBOLS,
    "chain_registry": CHAIN_REGISTRY,
    "pools": POOLS,
    "balance_snapshots": BALANCE_SNAPSHOTS,
    "swaps": SWAPS,
    "aggregator_quotes": AGGREGATOR_QUOTES,
    "mapping_contracts": MAPPING_CONTRACTS,
    "chain_list": CHAIN_LIST,
}


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan one Parquet source with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def require_columns(df: DataFrame, columns: list[str], what: str) -> None:
    """Fail early when an operator's input lacks a column it needs."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing columns {missing}")


class Tables:
    """Lazy access to the input tables below one folder (``<base>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, base: str):
        from bridgelens.session import ensure_utc

        ensure_utc(spark)
        self.spark = spark
        self.base = base.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, f"{self.base}/{name}.parquet", SCHEMAS[name])

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)
