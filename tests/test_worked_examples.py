"""Jobs on a few made-up rows with results worked out by hand."""

import datetime as dt

import pytest

from bridgelens.plans import contracts, fast_path, liquidity, pools, quotes, transfers, volume
from bridgelens.sources import registry, replica
from bridgelens.sources.tables import AGGREGATOR_QUOTES, ASSETS, BALANCE_SNAPSHOTS, CHAIN_REGISTRY, LIQUIDITY_EVENTS, POOLS, PRICE_TICKS, SWAPS, TRANSFERS

DAY = 86_400
UTC = dt.timezone.utc


def rows(spark, schema, *values):
    """Rows given by name; columns that are not named are NULL."""
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema)


def test_best_route_beside_this_bridge(spark):
    request = {"quoted_at": dt.datetime(2024, 1, 1, tzinfo=UTC), "aggregator": "A", "from_chain_id": 1, "to_chain_id": 2, "amount_in": "5"}
    offers = [("Portage", 98.0), ("Skyhop", 99.0), ("Ferrylane", 99.0), ("Skyhop, NATIVE", 95.0), ("native", 95.0), ("native", None), (None, 90.0)]
    table = rows(spark, AGGREGATOR_QUOTES, *[{**request, "quote_id": i, "used_bridges": b, "received_usd": v} for i, (b, v) in enumerate(offers)],
                 {**request, "aggregator": "B", "quote_id": 10, "used_bridges": "nativex", "received_usd": 1.0},
                 {**request, "aggregator": "C", "quote_id": 11, "used_bridges": "native"})
    found = {r.aggregator: r for r in quotes.rank_routes(table).collect()}
    a = found["A"]
    assert (a.routes, a.valued_routes, a.best_quote_id, a.best_usd) == (7, 6, 1, 99.0)
    assert (a.home_quote_id, a.home_usd, a.home_rank, a.home_gap_usd) == (3, 95.0, 4, 4.0)
    assert (found["B"].best_quote_id, found["B"].home_quote_id, found["B"].home_rank) == (10, None, None)
    assert (found["C"].routes, found["C"].best_quote_id, found["C"].home_usd) == (1, None, None)


def test_pool_yield_over_a_gap(spark):
    def trade(i, day, fee, balances, sold=10.0):
        return {"id": i, "domain": "d", "pool_id": "p", "timestamp": day * DAY + i, "fee": fee, "tokens_sold": sold, "balances": balances}

    trades = rows(spark, SWAPS, trade(1, 0, 1.0, None), trade(2, 1, 2.0, '["1000", "3000"]'), trade(3, 1, None, "[]", None),
                  trade(4, 3, 4.0, '["5000", "5000"]'), trade(5, 3, 0.0, '["1", "x"]'), {**trade(6, 0, 1.0, '["1", "1"]'), "pool_id": "retired"})
    pool = {"domain": "d", "key": "p", "pool_token_decimals": "[1, 2]"}
    found = pools.pool_fee_yield(pools.daily_pool_tvl(trades, rows(spark, POOLS, pool, pool))).orderBy("pool_id", "day").collect()
    assert [(r.trades, r.volume, r.fees, r.reserve_1, r.reserve_2) for r in found] == [
        (1, 10.0, 1.0, None, None), (2, 10.0, 2.0, 100.0, 30.0), (0, 0.0, 0.0, 100.0, 30.0), (2, 20.0, 4.0, 500.0, 50.0), (1, 10.0, 1.0, None, None)]
    assert found[0].fee_apr is None and found[4].fee_apr is None
    assert found[1].fee_apr == pytest.approx(365 * 1.5 / 130)
    assert found[3].fee_apr == pytest.approx(365 * (7 / 4) / ((130 + 130 + 550) / 3))


def test_router_yield_of_one_fee_in_a_week(spark):
    days = [(dt.date(2024, 1, i), "r", "d", "a", 0.7 if i == 3 else None, 1000.0) for i in range(1, 12)]
    table = spark.createDataFrame(days, "day date, router string, domain string, asset string, router_fee double, total_locked double")
    found = {r.day.day: r.fee_apr for r in liquidity.router_fee_yield(table).collect()}
    assert found[7] == pytest.approx(0.0365) and found[9] == pytest.approx(0.0365) and found[10] == 0
    assert found[3] == pytest.approx(365 * 0.7 / 3 / 1000)


def test_stuck_transfers_and_their_limits(spark):
    as_of = dt.datetime(2024, 1, 2, tzinfo=UTC)
    now = int(as_of.timestamp())
    def call(name, age, **more):
        return {"transfer_id": name, "xcall_timestamp": now - age, "status": "XCalled", "canonical_id": "c", "origin_domain": "o", "origin_transacting_amount": "50", **more}

    current = rows(spark, TRANSFERS, call("due", 21_600), call("late", 21_601), call("main", 43_200, destination_domain="6648936"),
                   call("main late", 43_205, destination_domain="6648936"), call("done", 90_000, status="CompletedSlow"),
                   call("executed", 90_000, execute_timestamp=now), call("no status", 90_000, status=None, canonical_id="unpriced"))
    ticks = rows(spark, PRICE_TICKS, {"id": 1, "canonical_id": "c", "timestamp": 0, "price": 2.0})
    assets = rows(spark, ASSETS, {"canonical_id": "c", "domain": "o", "id": "t", "decimal": 1.0})
    found = {r.transfer_id: (r.overdue_seconds, r.usd_amount) for r in transfers.stuck_transfers(current, ticks, assets, as_of).collect()}
    assert found == {"late": (1, 10.0), "main late": (5, 10.0), "no status": (68_400, None)}


def test_contracts_of_callers_and_their_share(spark):
    sheet = spark.createDataFrame([("0xAB", "Zap", "z", None, None), ("0xab", "App", "a", "x", "y"), ("0xab", "App", "a", "x", "y"), ("0xcd", "App", None, None, None)],
                                  "xcall_caller string, contract_name string, contract_author string, chain string, description string")
    calls = spark.createDataFrame([("1", "0xaB", 0, "S", 30.0), ("2", "0xCD", 5, "s", 30.0), ("3", "0xee", 9, None, None), ("4", None, 9, "t", 20.0)],
                                  "transfer_id string, xcall_caller string, xcall_timestamp long, xcall_tx_origin string, usd_amount double")
    named = {r.transfer_id: (r.contract_name, r.contract_author) for r in contracts.with_contracts(calls, sheet).collect()}
    assert named == {"1": ("App", "a"), "2": ("App", None), "3": (None, None), "4": (None, None)}
    found = {r.contract_name: (r.transfers, r.senders, r.usd_volume, r.usd_share) for r in contracts.integrator_volume(calls, sheet).collect()}
    assert found == {"App": (2, 1, 60.0, 0.75), None: (2, 1, 20.0, 0.25)}


def test_weekly_metrics_count_a_sender_once(spark):
    monday = 4 * DAY  # 5 January 1970
    def call(name, route, **more):
        return {"transfer_id": name, "origin_domain": route, "xcall_timestamp": monday + 6 * DAY, "xcall_tx_origin": "S", **more}

    table = rows(spark, TRANSFERS, call("1", "a", status="CompletedFast", execute_timestamp=monday + 6 * DAY + 10), call("2", None, origin_transacting_amount="000"),
                 call("3", "a", xcall_tx_origin="s", status="CompletedSlow", origin_transacting_amount="0x"))
    found = {(r.scope, r.origin_domain): r for r in volume.transfer_metrics_weekly(table).collect()}
    assert set(found) == {("route", "a"), ("route", None), ("overall", None)}
    whole = found["overall", None]
    assert (whole.week, whole.transfers, whole.unique_senders, whole.zero_amount_transfers) == (dt.date(1970, 1, 5), 3, 1, 1)
    assert (whole.fast_avg_ttv, whole.fast_avg_ttr, whole.slow_transfers) == (10.0, None, 1)


def test_chain_names_prefer_the_registry(spark):
    listed = spark.createDataFrame([(1, "b"), (1, "a"), (2, "x"), (3, None), (728126428, "old")], "chain_id long, name string")
    known = rows(spark, CHAIN_REGISTRY, {"fetched_at": dt.datetime(2024, 1, 1, tzinfo=UTC), "payload": '{"name": "Two", "chainId": 2, "domainId": "d"}'},
                 {"fetched_at": dt.datetime(2024, 1, 1, tzinfo=UTC), "payload": '{"name": "Nine", "chainId": 9, "domainId": "e"}'})
    assert {tuple(r) for r in registry.chain_dimension(listed, known).collect()} == {(1, "a"), (2, "Two"), (3, None), (728126428, "tron")}


def test_copies_are_replaced_as_a_whole(spark, scratch):
    def table(*ids):
        return spark.createDataFrame([(i, "v") for i in ids], "id long, value string")

    assert replica.current_replica(spark, scratch) is None
    replica.replicate({"a": table(1, 1, 2), "b": table()}, scratch, {"a": ["id"]})
    copy = replica.read_replica(spark, scratch, "a")
    assert copy.columns == ["id"] and sorted(r.id for r in copy.collect()) == [1, 1, 2]
    report = replica.key_report({"a": copy, "b": replica.read_replica(spark, scratch, "b")}, {"a": ["id"], "b": ["id", "value"]})
    assert [tuple(r) for r in report.orderBy("table_name").collect()] == [("a", 3, 2, 1), ("b", 0, 0, 0)]

    def fails(batches):
        raise RuntimeError("the source went away")

    broken = table(7).mapInArrow(fails, "id long, value string")
    with pytest.raises(Exception, match="the source went away"):
        replica.replicate({"a": table(9), "b": broken}, scratch)
    assert replica.read_replica(spark, scratch, "a").count() == 3  # the stopped run is not seen
    replica.replicate({"a": table(9), "b": table(9)}, scratch)
    assert [r.id for r in replica.read_replica(spark, scratch, "a").collect()] == [9]


HOUR = 3600
ONE_TOKEN = {"canonical_id": "c", "domain": "o", "id": "t", "decimal": 0.0}


def test_backlog_counts_each_full_hour(spark):
    def call(name, at, **more):
        return {"transfer_id": name, "xcall_timestamp": at, "status": "XCalled", "canonical_id": "c", "origin_domain": "o", "origin_transacting_amount": "5", **more}

    current = rows(spark, TRANSFERS, call("short", 600, execute_timestamp=2 * HOUR), call("within an hour", 601, execute_timestamp=3000),
                   call("open", 0), call("done", 0, status="CompletedFast"), call("delivered later", 7 * HOUR, execute_timestamp=99 * HOUR))
    ticks = rows(spark, PRICE_TICKS, {"id": 1, "canonical_id": "c", "timestamp": 0, "price": 2.0})
    as_of = dt.datetime(1970, 1, 1, 8, 59, tzinfo=UTC)
    found = transfers.transfer_backlog_hourly(current, ticks, rows(spark, ASSETS, ONE_TOKEN), as_of).orderBy("hour").collect()
    assert [(r.hour.hour, r.waiting, r.overdue, r.waiting_usd, r.overdue_usd) for r in found] == [
        (0, 1, 0, 10.0, 0.0), (1, 2, 0, 20.0, 0.0), *[(h, 1, 0, 10.0, 0.0) for h in range(2, 7)], (7, 2, 1, 20.0, 10.0), (8, 2, 1, 20.0, 10.0)]


def test_routers_that_could_have_fronted(spark):
    def event(i, router, at, amount, kind="Add"):
        return {"id": str(i), "router": router, "domain": "d", "asset": "a", "event": kind, "amount": amount, "timestamp": at}

    def call(name, at, amount, status="CompletedSlow", routers="[]"):
        return {"transfer_id": name, "xcall_timestamp": at, "status": status, "routers": routers, "canonical_id": "c", "origin_domain": "o",
                "destination_domain": "d", "destination_local_asset": "a", "origin_transacting_amount": amount}

    events = rows(spark, LIQUIDITY_EVENTS, event(1, "x", 100, 50.0), event(2, "y", 100, 80.0), event(3, "y", 7 * HOUR, 30.0, "Remove"))
    current = rows(spark, TRANSFERS, call("front", 200, "40", "CompletedFast", '["x"]'), call("unknown", 200, "9", "CompletedFast", "{z}"),
                   call("early", 99, "1"), call("busy", 200, "50"), call("freed", 200 + 5 * HOUR, "50"), call("less", 8 * HOUR, "50"), call("no amount", 300, None))
    found = {r.transfer_id: (r.best_liquidity, r.routers_able) for r in fast_path.fast_path_shortfalls(events, current, rows(spark, ASSETS, ONE_TOKEN)).collect()}
    assert found == {"early": (None, 0), "busy": (80.0, 1), "freed": (80.0, 2), "less": (50.0, 2), "no amount": (80.0, None)}


def test_balance_changes_are_explained(spark):
    def state(hours, balance):
        return {"router_address": "r", "asset_canonical_id": "c", "asset_domain": "o", "balance": balance, "snapshot_time": dt.datetime.fromtimestamp(hours * HOUR, UTC)}

    def front(name, hours):
        return {"transfer_id": name, "xcall_timestamp": hours * HOUR, "status": "CompletedFast", "routers": '["r"]', "canonical_id": "c", "origin_domain": "o",
                "destination_domain": "o", "destination_local_asset": "t", "origin_transacting_amount": "10"}

    snapshots = rows(spark, BALANCE_SNAPSHOTS, state(0, 100.0), state(24, 95.0), state(24, 95.0), state(48, None), state(72, 1.0))
    events = rows(spark, LIQUIDITY_EVENTS, {"id": "1", "router": "r", "domain": "o", "asset": "t", "event": "Add", "amount": 7.0, "timestamp": 24 * HOUR},
                  {"id": "2", "router": "r", "domain": "o", "asset": "t", "event": "Add", "amount": 9.0, "timestamp": 0})
    current = rows(spark, TRANSFERS, front("came back", 10), front("still out", 20))
    found = fast_path.balance_reconcile(snapshots, events, current, rows(spark, ASSETS, ONE_TOKEN)).orderBy("snapshot_time").collect()
    assert [(r.balance_change, r.ledger_change, r.locked, r.released, r.unexplained) for r in found] == [
        (-5.0, 7.0, 10.0, 0.0, -2.0), (None, 0.0, 0.0, 10.0, None), (None, 0.0, 0.0, 0.0, None)]


def test_trades_beside_the_latest_quotes(spark):
    def trade(i, at, sold, bought=9.0):
        return {"id": i, "domain": "d", "pool_id": "p", "sold_id": 1, "tokens_sold": sold, "tokens_bought": bought, "timestamp": at}

    def run(micros):
        return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=micros)

    history = spark.createDataFrame(
        [("d", "0xT", "10" + "0" * 18, run(10_500_000), 1.0), ("d", "0xt", "20" + "0" * 18, run(10_500_000), 2.0), ("d", "0xt", "20" + "0" * 18, run(10_500_000), 3.0),
         ("d", "0xt", "50" + "0" * 18, run(5_000_000), 4.0), ("d", "0xt", "50" + "0" * 18, run(20_000_000), None)],
        "domain_id string, asset string, amount string, requested_at timestamp, slippage double")
    trades = rows(spark, SWAPS, trade(1, 4, 10.0), trade(2, 10, 10.0), trade(3, 11, 10.0), trade(4, 30, 11.0), trade(5, 30, 50.0), trade(6, 30, 0.0), trade(7, 30, 5.0, None))
    pool = {"domain": "d", "key": "p", "pooled_tokens": '["0xS", "0xT"]'}
    found = {r.id: (r.quoted_at.second, r.quoted_size, r.quoted_slippage) for r in quotes.quote_accuracy(trades, rows(spark, POOLS, pool, pool), history).collect()}
    assert found == {2: (5, 50.0, 4.0), 3: (10, 10.0, 1.0), 4: (10, 20.0, 3.0), 5: (10, None, None)}
