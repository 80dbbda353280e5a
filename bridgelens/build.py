"""The scheduled build: every model rebuilt in dependency order, from the
transfer sync to the dashboards, with histories appended.

A nightly run syncs the change log from its saved cursor, rebuilds every
table model into a new folder of its own (``<out>/models/<run>/<model>``;
earlier builds are left in place for readers) and appends to the histories.  The weekly full refresh
restarts the synced table from the whole change log; histories (quote
history and its copy, pool and balance snapshots) are never rebuilt or
truncated.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from bridgelens.sources.sinks import write_table

# Models written at the same time, so that one's last tasks leave no cores idle.
AT_ONCE = 4


def _table_models(as_of_date: dt.date, as_of: dt.datetime) -> list[tuple[str, Callable, tuple[str, ...]]]:
    """(name, builder over Models, partition columns), in dependency order."""
    from pyspark.sql import functions as F

    from bridgelens.plans import (
        bridges, contracts, enrichment, flows, latency, liquidity, pools, pricing, quotes, routers, tokens, transfers, volume,
    )
    from bridgelens.sources import registry

    # What later models read is read back from where the build wrote it.
    def prices(m):
        return m.built["hourly_prices"].result()

    def balances(m):
        return m.built["router_balances_usd"].result()

    def feeds(m):
        t = m.tables
        native = bridges.native_feed(m.current, t.assets, t.token_symbols, t.chain_registry).withColumn("bridge", F.lit("native"))
        other = bridges.other_feed(t.other_bridge_transfers, t.chain_registry).withColumn("bridge", F.lit("other"))
        return native.unionByName(other)

    models = [
        ("chains", lambda m: registry.flatten_chains(m.tables.chain_registry), ()),
        ("staged_tokens", lambda m: registry.flatten_tokens(m.tables.chain_registry), ()),
        ("token_dimension", lambda m: m.token_dim, ()),
        ("chain_dimension", lambda m: registry.chain_dimension(m.tables.chain_list, m.tables.chain_registry), ()),
        ("dated_transfers", lambda m: transfers.dated_transfers(m.current), ()),
        ("enriched_transfers", lambda m: enrichment.enriched_view(m.enriched), ()),
        ("flow_edges", lambda m: m.edges, ()),
        ("hourly_prices", lambda m: pricing.hourly_prices(m.tables.price_ticks, m.tables.assets, m.tables.token_symbols), ()),
        ("latest_prices", lambda m: pricing.latest_prices(m.tables.price_ticks), ()),
        *[(f"net_flow_{h}h", (lambda h: lambda m: flows.net_flow_table(m.edges, h))(h), ()) for h in (1, 3, 6, 12, 24)],
        ("daily_netting", lambda m: flows.daily_netting(m.edges), ()),
        ("daily_netting_by_asset", lambda m: flows.daily_netting(m.edges, by=["asset"]), ()),
        ("netting_summary_90d", lambda m: flows.netting_summary(m.edges, as_of_date, 90), ()),
        ("netting_grid", lambda m: flows.netting_grid(m.edges, as_of_date), ()),
        ("bridge_net_flow_hourly", lambda m: bridges.bridge_net_flow(feeds(m), prices(m)), ()),
        ("ledger_net_flow", lambda m: bridges.ledger_net_flow(m.tables.bridge_ledger), ()),
        ("liquidity_ledger_daily", lambda m: liquidity.liquidity_ledger(m.tables.liquidity_events, "day"), ()),
        ("router_fee_accrual", lambda m: liquidity.router_fee_accrual(m.current, m.tables.assets), ()),
        ("daily_tvl", lambda m: liquidity.daily_tvl(m.tables.liquidity_events, m.current, m.tables.balance_snapshots,
                                                     m.tables.assets, m.tables.token_symbols, prices(m)), ()),
        ("hourly_liquidity", lambda m: liquidity.hourly_liquidity(m.tables.liquidity_events, m.current, m.tables.assets,
                                                                   m.tables.token_symbols, prices(m)), ()),
        ("slow_path_volume", lambda m: liquidity.slow_path_volume(m.current, m.tables.assets, m.tables.token_symbols,
                                                                   prices(m)), ()),
        ("latency_daily", lambda m: latency.latency_daily(m.enriched, as_of_date), ()),
        ("latency_labeled", lambda m: latency.label_latency(m.built["latency_daily"].result(), m.tables.chain_registry, m.token_dim), ()),
        ("daily_volume", lambda m: volume.daily_volume(m.enriched), ()),
        ("transfer_metrics_daily", lambda m: volume.transfer_metrics_daily(m.current), ()),
        ("router_balances_usd", lambda m: routers.router_balances_usd(
            m.tables.balance_snapshots, m.tables.liquidity_events, m.tables.assets, m.tables.price_ticks), ()),
        ("router_bids", lambda m: routers.router_bids(m.tables.router_status), ()),
        ("router_activity", lambda m: routers.router_activity(
            balances(m), routers.router_bids(m.tables.router_status), m.current, m.tables.assets, as_of), ()),
        ("transfers_with_balances", lambda m: routers.transfers_with_balances(m.enriched, balances(m)), ()),
        ("transfer_contract_details", lambda m: contracts.transfer_contract_details(
            m.enriched, m.tables.mapping_contracts, m.tables.assets), ()),
        ("pool_fee_yield", lambda m: pools.pool_fee_yield(pools.daily_pool_tvl(m.tables.swaps, m.tables.pools)), ()),
        ("router_metrics", lambda m: routers.router_metrics(m.enriched, balances(m), m.tables.assets, as_of_date), ()),
        ("pool_tvl", lambda m: pools.pool_tvl(m.tables.pools, m.tables.assets, m.tables.price_ticks), ()),
        ("pool_metrics", lambda m: pools.pool_metrics(m.built["pool_tvl"].result(), m.built["router_metrics"].result(), as_of_date), ()),
        ("pathway_coverage", lambda m: quotes.pathway_coverage(m.tables.router_status, m.current), ()),
        ("asset_table_audit", lambda m: tokens.asset_table_audit(m.tables.assets), ()),
    ]
    return models


def nightly_build(
    spark: SparkSession,
    base: str,
    out: str,
    as_of: dt.datetime,
    full_refresh: bool = False,
) -> DataFrame:
    """Rebuild every model under ``out`` and append the histories.

    Returns one row per model written: ``model, kind, path, rows``.
    """
    from bridgelens.jobs import Models
    from bridgelens.plans.liquidity import current_balances
    from bridgelens.plans.quotes import slippage_curve
    from bridgelens.sources.history import append_quotes, append_snapshot, copy_new_rows, read_history
    from bridgelens.sources.sync import read_synced, sync_transfers
    from bridgelens.sources.tables import Tables

    as_of = as_of.astimezone(dt.timezone.utc)
    tables = Tables(spark, base)
    run = f"{as_of:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    sync_root = f"{out}/transfers_current"
    synced = sync_transfers(spark, tables.transfers, sync_root, restart=full_refresh)
    current = read_synced(spark, synced).drop("xcall_date")
    models = Models(spark, base, workdir=f"{out}/models/{run}/_work", current=current)
    done: list[tuple[str, str, str, int]] = [("transfers_current", "table", sync_root, current.count())]

    def write(name: str, build: Callable, partition_by: tuple[str, ...]) -> DataFrame:
        write_table(build(models), f"{out}/models/{run}/{name}", partition_by, mode="errorifexists")
        return spark.read.parquet(f"{out}/models/{run}/{name}")

    models.edges  # writes all that several models share
    # A model waits only for models before it, which have been started by then.
    with ThreadPoolExecutor(AT_ONCE) as pool:
        for name, build, partition_by in _table_models(as_of.date(), as_of):
            models.built[name] = pool.submit(write, name, build, partition_by)
    for name, model in models.built.items():
        done.append((name, "table", f"{out}/models/{run}/{name}", model.result().count()))
    histories = {
        "slippage_history": lambda p: append_quotes(tables.quote_responses, p),
        "slippage_history_copy": lambda p: copy_new_rows(read_history(spark, f"{out}/slippage_history"), p),
        "pools_history": lambda p: append_snapshot(tables.pools, p, as_of),
        "balances_history": lambda p: append_snapshot(
            current_balances(tables.balance_snapshots).drop("snapshot_time"), p, as_of),
    }
    for name, append in histories.items():
        path = f"{out}/{name}"
        append(path)
        done.append((name, "history", path, spark.read.parquet(path).count()))
    curve = f"{out}/models/{run}/slippage_curve"
    write_table(slippage_curve(read_history(spark, f"{out}/slippage_history"), tables.chain_registry), curve, mode="errorifexists")
    done.append(("slippage_curve", "table", curve, spark.read.parquet(curve).count()))
    return spark.createDataFrame(done, "model string, kind string, path string, rows long")
