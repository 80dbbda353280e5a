"""Runnable jobs: each takes a session and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns the job's DataFrame.

Shared models (current transfers, the token dimension, enriched transfers)
are written once per ``Models`` instance below the session's checkpoint
folder, so every reader shares them and the planner sees their real size;
``shared_models`` hands the same instance to every job of the application
while the input files stay unchanged.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import Future
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bridgelens.session import run_folder
from bridgelens.sources.sinks import materialize
from bridgelens.sources.tables import Tables

DEFAULT_AS_OF_DATE = dt.date(2024, 3, 31)
DEFAULT_AS_OF = dt.datetime(2024, 3, 31, 23, 59, 59, tzinfo=dt.timezone.utc)
DEFAULT_CLOSED_AT = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


class Models:
    """The shared intermediate models of one run over one input folder."""

    def __init__(self, spark: SparkSession, base: str, workdir: str | None = None,
                 current: DataFrame | None = None):
        self.spark = spark
        self.tables = Tables(spark, base)
        self._workdir = workdir
        self.built: dict[str, Future[DataFrame]] = {}  # models that a build writes, by name
        if current is not None:
            self.__dict__["current"] = current

    @property
    def workdir(self) -> str:
        if self._workdir is None:
            self._workdir = run_folder(self.spark, "models")
        return self._workdir

    @cached_property
    def current(self) -> DataFrame:
        """Current transfers, written once: every model below reads this table."""
        from bridgelens.plans.transfers import current_transfers

        # Dealt by key first, so that whole rows are ordered in small parts and not per input
        # file.  Sorted by call time, the pages of this table and of the enriched one keep to
        # narrow time ranges, and date filters skip most of them.
        current = current_transfers(self.tables.transfers.repartition("transfer_id"))
        return materialize(current.sortWithinPartitions("xcall_timestamp"), f"{self.workdir}/current_transfers")

    @property
    def enriched_once(self) -> DataFrame:
        """Enriched transfers for a job that reads a few columns of them a single time: the
        written table if there is one, else only these columns are enriched."""
        from bridgelens.plans.enrichment import enrich_transfers_full

        if "enriched" in self.__dict__:
            return self.enriched
        t = self.tables
        return enrich_transfers_full(self.current_once, t.price_ticks, t.chain_registry, self.token_dim)

    @property
    def current_once(self) -> DataFrame:
        """Current transfers for a job that reads a few columns of them a single time: the
        written table if there is one, else picked from these columns of the change log."""
        from bridgelens.plans.transfers import current_transfers

        return self.current if "current" in self.__dict__ else current_transfers(self.tables.transfers)

    @cached_property
    def token_dim(self) -> DataFrame:
        from bridgelens.plans.tokens import token_dimension

        t = self.tables
        dim = token_dimension(self.current_once, t.chain_registry, t.assets, t.token_symbols)
        return materialize(dim, f"{self.workdir}/token_dimension")

    @cached_property
    def enriched(self) -> DataFrame:
        from bridgelens.plans.enrichment import enrich_transfers_full

        t = self.tables
        full = enrich_transfers_full(self.current, t.price_ticks, t.chain_registry, self.token_dim)
        return materialize(full, f"{self.workdir}/enriched_transfers")

    @cached_property
    def edges(self) -> DataFrame:
        from bridgelens.plans.enrichment import flow_edges

        return flow_edges(self.enriched)


# Inputs the shared models are built from.
MODEL_INPUTS = ("transfers", "price_ticks", "chain_registry", "assets", "token_symbols")
_SHARED: dict[tuple, Models] = {}


def input_signature(spark: SparkSession, base: str, tables=MODEL_INPUTS) -> tuple:
    """Path, size and modification time of every file of ``tables``: a listing
    only, the file contents are not read."""
    paths = [f"{base.rstrip('/')}/{t}.parquet" for t in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    rows = files.select("path", "length", "modificationTime").collect()
    return tuple(sorted((r.path, r.length, str(r.modificationTime)) for r in rows))


def shared_models(spark: SparkSession, base: str) -> Models:
    """The ``Models`` of ``base`` for this application, reused by every job that reads
    the same, unchanged input files, so current transfers, the token dimension and
    the enriched transfers are written once for all of them."""
    key = (spark.sparkContext.applicationId, base.rstrip("/"), input_signature(spark, base))
    models = _SHARED.get(key)
    if models is None:
        models = _SHARED[key] = Models(spark, base)
    return models


# ---------------------------------------------------------------- transfers


def dated_transfers(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.transfers import dated_transfers as build

    return build(shared_models(spark, base).current_once)


def price_transfers(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.transfers import price_transfers as build

    m = shared_models(spark, base)
    return build(m.current_once, m.tables.price_ticks, m.tables.assets)


def transfer_latency(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.transfers import transfer_latency as build

    return build(shared_models(spark, base).current_once)


def transfers_passthrough(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.sources.sinks import as_view

    return as_view(Tables(spark, base).transfers, "transfers_passthrough")


# ------------------------------------------------------------------- tokens


def token_dimension(spark: SparkSession, base: str) -> DataFrame:
    return shared_models(spark, base).token_dim


def observed_token_pairs(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.tokens import observed_pairs

    return observed_pairs(Tables(spark, base).transfers)


def unmapped_tokens(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.tokens import unmapped_tokens as build

    t = Tables(spark, base)
    return build(t.transfers, t.chain_registry, t.assets, t.token_symbols)


def asset_table_audit(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.tokens import asset_table_audit as build

    return build(Tables(spark, base).assets)


def registry_reconcile(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.tokens import registry_reconcile as build

    t = Tables(spark, base)
    return build(t.chain_registry, t.assets)


def flatten_chains(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.sources.registry import flatten_chains as build

    return build(Tables(spark, base).chain_registry)


def flatten_tokens(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.sources.registry import flatten_tokens as build

    return build(Tables(spark, base).chain_registry)


# --------------------------------------------------------------- enrichment


def enrich_transfers(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.enrichment import enriched_view

    return enriched_view(shared_models(spark, base).enriched)


def relayer_fee_lines(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.enrichment import relayer_fee_lines as build

    m = shared_models(spark, base)
    return build(m.current, m.token_dim)


def flow_edges(spark: SparkSession, base: str) -> DataFrame:
    return shared_models(spark, base).edges


def enrichment_amount_audit(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.enrichment import enrichment_amount_audit as build

    return build(shared_models(spark, base).enriched)


# -------------------------------------------------------------------- flows


def net_flow_hours(spark: SparkSession, base: str, hours: int) -> DataFrame:
    from bridgelens.plans.flows import net_flow_table

    return net_flow_table(shared_models(spark, base).edges, hours)


def net_flow_1h(spark: SparkSession, base: str) -> DataFrame:
    return net_flow_hours(spark, base, 1)


def net_flow_3h(spark: SparkSession, base: str) -> DataFrame:
    return net_flow_hours(spark, base, 3)


def net_flow_6h(spark: SparkSession, base: str) -> DataFrame:
    return net_flow_hours(spark, base, 6)


def net_flow_12h(spark: SparkSession, base: str) -> DataFrame:
    return net_flow_hours(spark, base, 12)


def net_flow_24h(spark: SparkSession, base: str) -> DataFrame:
    return net_flow_hours(spark, base, 24)


def daily_netting(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.flows import daily_netting as build

    return build(shared_models(spark, base).edges)


def daily_netting_by_asset(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.flows import daily_netting as build

    return build(shared_models(spark, base).edges, by=["asset"])


def netting_medians(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.flows import netting_medians as build

    return build(shared_models(spark, base).edges)


def netting_summary_90d(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    from bridgelens.plans.flows import netting_summary

    return netting_summary(shared_models(spark, base).edges, as_of, 90)


def netting_grid(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    from bridgelens.plans.flows import netting_grid as build

    return build(shared_models(spark, base).edges, as_of)


# ------------------------------------------------------------------ pricing


def price_groups(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.pricing import price_groups as build

    return build(Tables(spark, base).token_symbols)


def hourly_prices(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.pricing import hourly_prices as build

    t = Tables(spark, base)
    return build(t.price_ticks, t.assets, t.token_symbols)


def latest_prices(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.pricing import latest_prices as build

    return build(Tables(spark, base).price_ticks)


# ------------------------------------------------------------------ bridges


def bridge_net_flow_hourly(spark: SparkSession, base: str) -> DataFrame:
    from pyspark.sql import functions as F

    from bridgelens.plans.bridges import bridge_net_flow, native_feed, other_feed
    from bridgelens.plans.pricing import hourly_prices as prices

    m = shared_models(spark, base)
    t = m.tables
    feeds = native_feed(m.current_once, t.assets, t.token_symbols, t.chain_registry).withColumn("bridge", F.lit("native"))
    feeds = feeds.unionByName(other_feed(t.other_bridge_transfers, t.chain_registry).withColumn("bridge", F.lit("other")))
    return bridge_net_flow(feeds, prices(t.price_ticks, t.assets, t.token_symbols))


def ledger_net_flow(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.bridges import ledger_net_flow as build

    return build(Tables(spark, base).bridge_ledger)


def ledger_netting_means(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.bridges import ledger_net_flow as flows
    from bridgelens.plans.bridges import ledger_netting_means as build

    return build(flows(Tables(spark, base).bridge_ledger))


# ---------------------------------------------------------------- liquidity


def running_liquidity(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.liquidity import running_liquidity as build

    return build(Tables(spark, base).liquidity_events)


def liquidity_ledger_daily(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.liquidity import liquidity_ledger

    return liquidity_ledger(Tables(spark, base).liquidity_events, "day")


def liquidity_ledger_hourly(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.liquidity import liquidity_ledger

    return liquidity_ledger(Tables(spark, base).liquidity_events, "hour")


def gap_filled_liquidity_daily(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.liquidity import gap_filled_liquidity_daily as build

    return build(Tables(spark, base).liquidity_events)


def router_fee_accrual(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.liquidity import router_fee_accrual as build

    m = shared_models(spark, base)
    return build(m.current, m.tables.assets)


def lock_and_release(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.liquidity import lock_and_release as build

    m = shared_models(spark, base)
    return build(m.current, m.tables.assets)


def closing_balance_snapshots(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.liquidity import closing_balance_snapshots as build

    return build(Tables(spark, base).balance_snapshots)


def daily_tvl(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.liquidity import daily_tvl as build
    from bridgelens.plans.pricing import hourly_prices as prices

    m = shared_models(spark, base)
    t = m.tables
    return build(t.liquidity_events, m.current, t.balance_snapshots, t.assets, t.token_symbols,
                 prices(t.price_ticks, t.assets, t.token_symbols))


def hourly_liquidity(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.liquidity import hourly_liquidity as build
    from bridgelens.plans.pricing import hourly_prices as prices

    m = shared_models(spark, base)
    t = m.tables
    return build(t.liquidity_events, m.current, t.assets, t.token_symbols, prices(t.price_ticks, t.assets, t.token_symbols))


def router_utilisation_hourly(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.liquidity import router_utilisation_hourly as build

    m = shared_models(spark, base)
    return build(m.tables.liquidity_events, m.current, m.tables.assets)


def slow_path_volume(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.liquidity import slow_path_volume as build
    from bridgelens.plans.pricing import hourly_prices as prices

    m = shared_models(spark, base)
    t = m.tables
    return build(m.current, t.assets, t.token_symbols, prices(t.price_ticks, t.assets, t.token_symbols))


# ------------------------------------------------------------------ latency


def latency_daily(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    from bridgelens.plans.latency import latency_daily as build

    return build(shared_models(spark, base).enriched, as_of)


def latency_labeled(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    from bridgelens.plans.latency import label_latency, latency_daily as build

    m = shared_models(spark, base)
    return label_latency(build(m.enriched, as_of), m.tables.chain_registry, m.token_dim)


def latency_quantiles_approx(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    from bridgelens.plans.latency import latency_quantiles_approx as build

    return build(shared_models(spark, base).enriched, as_of)


# ------------------------------------------------------------------- volume


def daily_volume(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.volume import daily_volume as build

    return build(shared_models(spark, base).enriched)


def hourly_volume(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.volume import hourly_volume as build

    return build(shared_models(spark, base).enriched)


def transfer_metrics_daily(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.volume import transfer_metrics_daily as build

    return build(shared_models(spark, base).current_once)


def unique_senders_approx(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.volume import unique_senders_approx as build

    return build(shared_models(spark, base).current_once)


# ------------------------------------------------------------------ routers


def _balances_usd(t: Tables) -> DataFrame:
    from bridgelens.plans.routers import router_balances_usd as build

    return build(t.balance_snapshots, t.liquidity_events, t.assets, t.price_ticks)


def router_balances_usd(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.sources.sinks import as_view

    return as_view(_balances_usd(Tables(spark, base)), "router_balances_usd")


def router_bids(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.routers import router_bids as build

    return build(Tables(spark, base).router_status)


def flatten_router_status(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.sources.monitoring import flatten_router_status as build

    return build(Tables(spark, base).router_status)


def router_activity(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    from bridgelens.plans.routers import router_activity as build, router_bids as bids

    m = shared_models(spark, base)
    t = m.tables
    return build(_balances_usd(t), bids(t.router_status), m.current, t.assets, as_of)


def router_metrics(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    from bridgelens.plans.routers import router_metrics as build

    m = shared_models(spark, base)
    return build(m.enriched_once, _balances_usd(m.tables), m.tables.assets, as_of)


def transfers_with_balances(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.routers import transfers_with_balances as build

    m = shared_models(spark, base)
    return build(m.enriched, _balances_usd(m.tables))


def router_liquidity_totals(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.routers import router_liquidity_totals as build

    return build(_balances_usd(Tables(spark, base)))


# -------------------------------------------------------------------- pools


def pool_tvl(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.pools import pool_tvl as build

    t = Tables(spark, base)
    return build(t.pools, t.assets, t.price_ticks)


def pool_metrics(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF_DATE) -> DataFrame:
    from bridgelens.plans.pools import pool_metrics as build, pool_tvl as tvl
    from bridgelens.plans.routers import router_metrics as rm

    m = shared_models(spark, base)
    t = m.tables
    return build(tvl(t.pools, t.assets, t.price_ticks), rm(m.enriched, _balances_usd(t), t.assets, as_of), as_of)


# ------------------------------------------------------------ quotes, paths


def quote_slippage(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.sources.monitoring import quote_slippage as build

    return build(Tables(spark, base).quote_responses)


def quote_probe_coverage(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.sources.monitoring import quote_probe_coverage as build

    return build(Tables(spark, base).quote_responses)


def pathway_coverage(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.quotes import pathway_coverage as build

    m = shared_models(spark, base)
    return build(m.tables.router_status, m.current)


# ---------------------------------------------------------------- histories


def slippage_history(spark: SparkSession, base: str) -> DataFrame:
    """Run the history append over the landed replies into a fresh history and read it back."""
    from bridgelens.sources.history import append_quotes, read_history

    path = run_folder(spark, "slippage_history") + "/history"
    append_quotes(Tables(spark, base).quote_responses, path)
    return read_history(spark, path)


def slippage_history_copy(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.sources.history import append_quotes, copy_new_rows, read_history

    root = run_folder(spark, "slippage_history_copy")
    append_quotes(Tables(spark, base).quote_responses, f"{root}/history")
    copy_new_rows(read_history(spark, f"{root}/history"), f"{root}/copy")
    return read_history(spark, f"{root}/copy")


def slippage_curve(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.quotes import slippage_curve as build

    return build(slippage_history(spark, base), Tables(spark, base).chain_registry)


def snapshot_pools(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    from bridgelens.sources.history import append_snapshot

    path = run_folder(spark, "snapshot_pools") + "/pools_history"
    return append_snapshot(Tables(spark, base).pools, path, as_of)


def snapshot_balances(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    from bridgelens.plans.liquidity import current_balances
    from bridgelens.sources.history import append_snapshot

    path = run_folder(spark, "snapshot_balances") + "/balances_history"
    state = current_balances(Tables(spark, base).balance_snapshots).drop("snapshot_time")
    return append_snapshot(state, path, as_of)


def sync_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Sync the change log into a fresh current-state table (a second run finds nothing new)."""
    from bridgelens.sources.sync import read_synced, sync_transfers as step

    root = run_folder(spark, "sync_transfers")
    changes = Tables(spark, base).transfers
    step(spark, changes, root)
    return read_synced(spark, step(spark, changes, root))


def transfer_amount_rejects(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.sources.sync import amount_rejects

    return amount_rejects(Tables(spark, base).transfers)


# ---------------------------------------------------------------- streaming


def _stream_source(base: str, table: str) -> str:
    # A file stream reads a folder or a glob; the bracket turns a single
    # Parquet file into a one-file glob.
    path = f"{base.rstrip('/')}/{table}.parquet"
    return path[:-1] + "[" + path[-1] + "]"


def _lookups(m: Models):
    from bridgelens.streaming.enrich import StaticLookups

    t = m.tables
    return StaticLookups.build(m.token_dim, t.chain_registry, t.price_ticks, m.enriched)


def stream_transfer_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Run the upsert stream to the end of the input, once more as a restart, and read the table."""
    from bridgelens.streaming.streams import stream_transfer_upsert as start
    from bridgelens.streaming.tables import read_current

    root = run_folder(spark, "stream_transfer_upsert")
    for _ in range(2):
        start(spark, _stream_source(base, "transfers"), f"{root}/table", f"{root}/checkpoint")
    return read_current(spark, f"{root}/table")


def stream_enrich_transfers(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.streaming.streams import stream_enrich_transfers as start
    from bridgelens.streaming.tables import read_current

    root = run_folder(spark, "stream_enrich_transfers")
    lk = _lookups(shared_models(spark, base))
    for _ in range(2):
        start(spark, _stream_source(base, "transfers"), lk, f"{root}/table", f"{root}/checkpoint")
    return read_current(spark, f"{root}/table").drop("xcall_date")


def stream_router_balance(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.streaming.streams import stream_router_balance as start
    from bridgelens.streaming.tables import read_current

    root = run_folder(spark, "stream_router_balance")
    for _ in range(2):
        start(spark, _stream_source(base, "liquidity_events"), f"{root}/table", f"{root}/checkpoint")
    return read_current(spark, f"{root}/table")


def stream_slippage_history(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.sources.history import read_history
    from bridgelens.streaming.streams import stream_slippage_history as start

    root = run_folder(spark, "stream_slippage_history")
    for _ in range(2):
        start(spark, _stream_source(base, "quote_responses"), f"{root}/history", f"{root}/checkpoint")
    return read_history(spark, f"{root}/history")


def stream_net_flow(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.streaming.streams import net_flow_result, stream_net_flow as start
    from bridgelens.streaming.tables import read_current

    from bridgelens.streaming.streams import record_late_versions

    root = run_folder(spark, "stream_net_flow")
    lk = _lookups(shared_models(spark, base))
    for _ in range(2):
        q = start(spark, _stream_source(base, "transfers"), lk, f"{root}/table", f"{root}/checkpoint")
        record_late_versions(spark, q, f"{root}/late_versions")
    return net_flow_result(read_current(spark, f"{root}/table"))


def stream_trailing_volume(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.streaming.streams import stream_trailing_volume as start, trailing_volume_result
    from bridgelens.streaming.tables import read_current

    root = run_folder(spark, "stream_trailing_volume")
    lk = _lookups(shared_models(spark, base))
    for _ in range(2):
        start(spark, _stream_source(base, "transfers"), lk, f"{root}/table", f"{root}/checkpoint")
    return trailing_volume_result(read_current(spark, f"{root}/table"))


# -------------------------------------------------------------------- build


def nightly_build(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run the scheduled build into a fresh folder; one row per model written."""
    from bridgelens.build import nightly_build as run

    return run(spark, base, run_folder(spark, "nightly_build"), as_of)


# -------------------------------------------------------------- pool trades


def swap_volume(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.pools import swap_volume as build

    return build(Tables(spark, base).swaps, "hour")


def daily_pool_tvl(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.pools import daily_pool_tvl as build

    t = Tables(spark, base)
    return build(t.swaps, t.pools)


def pool_fee_yield(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.pools import pool_fee_yield as build

    return build(daily_pool_tvl(spark, base))


# ------------------------------------------- contracts, worklists, comparisons


def rank_routes(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.quotes import rank_routes as build

    return build(Tables(spark, base).aggregator_quotes)


def transfer_contract_details(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.contracts import transfer_contract_details as build

    m = shared_models(spark, base)
    return build(m.enriched, m.tables.mapping_contracts, m.tables.assets)


def integrator_volume(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.contracts import integrator_volume as build

    m = shared_models(spark, base)
    return build(m.enriched, m.tables.mapping_contracts)


def stuck_transfers(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    from bridgelens.plans.transfers import stuck_transfers as build

    m = shared_models(spark, base)
    return build(m.current_once, m.tables.price_ticks, m.tables.assets, as_of)


def transfer_metrics_weekly(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.volume import transfer_metrics_weekly as build

    return build(shared_models(spark, base).current_once)


def router_fee_yield(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.liquidity import router_fee_yield as build

    return build(daily_tvl(spark, base))


def chain_dimension(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.sources.registry import chain_dimension as build

    t = Tables(spark, base)
    return build(t.chain_list, t.chain_registry)


def replicate_indexer(spark: SparkSession, base: str) -> DataFrame:
    """Copy the indexer's tables into a fresh folder and report on the copies."""
    from bridgelens.sources.replica import INDEXER_KEYS, key_report, read_replica, replicate

    root, tables = run_folder(spark, "replicate_indexer"), Tables(spark, base)
    replicate({name: tables.read(name) for name in INDEXER_KEYS}, root)
    return key_report({name: read_replica(spark, root, name) for name in INDEXER_KEYS}, INDEXER_KEYS)


def transfer_backlog_hourly(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    from bridgelens.plans.transfers import transfer_backlog_hourly as build

    m = shared_models(spark, base)
    return build(m.current, m.tables.price_ticks, m.tables.assets, as_of)


def quote_accuracy(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.quotes import quote_accuracy as build

    t = Tables(spark, base)
    return build(t.swaps, t.pools, slippage_history(spark, base))


def fast_path_shortfalls(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.fast_path import fast_path_shortfalls as build

    m = shared_models(spark, base)
    return build(m.tables.liquidity_events, m.current, m.tables.assets)


def balance_reconcile(spark: SparkSession, base: str) -> DataFrame:
    from bridgelens.plans.fast_path import balance_reconcile as build

    m = shared_models(spark, base)
    return build(m.tables.balance_snapshots, m.tables.liquidity_events, m.current, m.tables.assets)


def restate_daily_volume(spark: SparkSession, base: str, closed_at: dt.datetime = DEFAULT_CLOSED_AT) -> DataFrame:
    """Publish the daily volume as known at ``closed_at``, replace the days that changed
    since, and report them."""
    from bridgelens.plans.restatement import publish, restate, volume_then_and_now
    from pyspark.sql import functions as F

    root, t = run_folder(spark, "restate_daily_volume"), Tables(spark, base)
    days = materialize(volume_then_and_now(t.transfers, t.price_ticks, t.assets, closed_at), f"{root}/days")
    restate(days, publish(days, f"{root}/published"), f"{root}/restated")
    return days.where(F.col("changed_transfers") > 0)
