"""Worked examples of the model rules, on rows built here (odd ones included)."""

import datetime as dt

from pyspark.sql import functions as F

from bridgelens.plans.latency import _exact_quantile
from bridgelens.plans.liquidity import hourly_liquidity, lock_and_release
from bridgelens.plans.tokens import token_dimension
from bridgelens.sources.tables import ASSETS, CHAIN_REGISTRY, LIQUIDITY_EVENTS, TOKEN_SYMBOLS, TRANSFERS

T0 = 1704067200  # 2024-01-01 00:00:00 UTC


def transfer(tid, **kw):
    base = dict(transfer_id=tid, status="CompletedFast", origin_domain="1", destination_domain="2",
                canonical_id="c1", origin_transacting_asset="0xo", destination_transacting_asset="0xd",
                destination_local_asset="0xl", origin_transacting_amount="40000000", routers='["0xr"]',
                xcall_timestamp=T0 + 3600, update_time=dt.datetime(2024, 1, 1, 2))
    base.update(kw)
    return tuple(base.get(f.name) for f in TRANSFERS.fields)


def test_lock_and_release_example(spark):
    # Add 100 at 00:00, fast 40 at 01:00, 5-hour delay: 100, then 60 until 05:00, 100 at 06:00.
    transfers = spark.createDataFrame([transfer("t1")], TRANSFERS)
    assets = spark.createDataFrame([("c1", "1", "2", "0xl", "k", "0xl", "0xd", 6.0, 6.0)], ASSETS)
    events = spark.createDataFrame(
        [("e1", "0xr", "2", "0xl", "Add", 100.0, 100.0, 1.0, T0, "h", 1)], LIQUIDITY_EVENTS
    )
    symbols = spark.createDataFrame([("0xL", "0xl", "nextUSDC", "false")], TOKEN_SYMBOLS)
    hours = [dt.datetime(2024, 1, 1, h) for h in range(0, 8)]
    prices = spark.createDataFrame([("USDC", h, 1.0, 1) for h in hours], "price_group string, hour timestamp, avg_price double, ticks long")
    lr = {r.hour.hour: (r.locked, r.released) for r in lock_and_release(transfers, assets).collect()}
    assert lr == {1: (40.0, 0.0), 6: (0.0, 40.0)}
    hl = {r.hour.hour: r.total_locked for r in hourly_liquidity(events, transfers, assets, symbols, prices).collect()}
    assert hl == {0: 100.0, 1: 60.0, 2: 60.0, 3: 60.0, 4: 60.0, 5: 60.0, 6: 100.0}


def test_main_chain_releases_after_twelve_hours(spark):
    transfers = spark.createDataFrame([transfer("t1", destination_domain="6648936")], TRANSFERS)
    assets = spark.createDataFrame([("c1", "1", "6648936", "0xl", "k", "0xl", "0xd", 6.0, 6.0)], ASSETS)
    lr = {r.hour.hour: (r.locked, r.released) for r in lock_and_release(transfers, assets).collect()}
    assert lr == {1: (40.0, 0.0), 13: (0.0, 40.0)}


def registry(spark, docs):
    return spark.createDataFrame([(dt.datetime(2024, 1, 1), d) for d in docs], CHAIN_REGISTRY)


def test_token_types_follow_the_first_rule_that_holds(spark):
    reg = registry(spark, [
        '{"name": "One", "chainId": 1, "domainId": "1", "assetId": {"0xLOCAL": {"symbol": "nextUSDC", "decimals": 6}}}',
        "not json",
    ])
    rows = [
        transfer("a", origin_transacting_asset="0xlocal", destination_transacting_asset="0xadopted"),
        transfer("b", origin_transacting_asset="0xnorow", destination_transacting_asset="0xxerc", destination_domain="1"),
        transfer("c", origin_transacting_asset=None, destination_transacting_asset="0xplain", destination_domain="1"),
    ]
    current = spark.createDataFrame(rows, TRANSFERS)
    assets = spark.createDataFrame([
        ("c1", "1", "1", "0xlocal", "k", "0xlocal", "0xadopted", 6.0, 6.0),
        ("c1", "1", "2", "0xadopted", "k", "0xlocal2", "0xadopted", 6.0, 6.0),
    ], ASSETS)
    symbols = spark.createDataFrame([
        ("0xA", "0xadopted", "USDC", "false"), ("0xN", "0xnorow", "nextDAI", "FALSE"),
        ("0xX", "0xxerc", "nextABC", "true"), ("0xX", "0xxerc", "nextABC ", "TRUE"),
        ("0xP", "0xplain", "ZRB", None),
    ], TOKEN_SYMBOLS)
    dim = {(r.domain, r.asset): r for r in token_dimension(current, reg, assets, symbols).collect()}
    assert dim[("1", "0xlocal")].asset_type is None  # registry name, but no curated flag: neither rule holds
    assert dim[("1", "0xlocal")].asset_name == "nextusdc" and dim[("1", "0xlocal")].asset_decimals == 6.0
    assert dim[("2", "0xadopted")].asset_type == "adopted"
    assert dim[("1", "0xnorow")].asset_type == "local"
    assert dim[("1", "0xxerc")].asset_type == "adopted" and dim[("1", "0xxerc")].is_xerc20 is True
    assert dim[("1", "0xplain")].asset_type == "adopted"
    assert dim[("1", "0xlocal")].domain_name == "One"


def test_exact_quantile_is_smallest_value_covering_p(spark):
    df = spark.createDataFrame([(v,) for v in range(1, 11)] + [(None,)], "ttv long")
    got = df.agg(*[_exact_quantile("ttv", p).alias(str(p)) for p in (0.1, 0.5, 0.8, 0.9, 0.95, 0.99)]).collect()[0]
    assert [int(x) for x in got] == [1, 5, 8, 9, 10, 10]
    four = spark.createDataFrame([(v,) for v in (1, 2, 3, 4)], "ttv long")
    assert int(four.agg(_exact_quantile("ttv", 0.8)).collect()[0][0]) == 4


def test_enrichment_keeps_row_count_with_dirty_lookups(spark):
    from bridgelens.plans.enrichment import enrich_transfers_full
    from bridgelens.sources.tables import PRICE_TICKS

    reg = registry(spark, [
        '{"name": "One", "chainId": 1, "domainId": "1", "assetId": {}}',
        '{"name": "One again", "chainId": 1, "domainId": "1"}',
    ])
    current = spark.createDataFrame([transfer("a"), transfer("b", canonical_id=None), transfer("c", routers="{0xq,0xr}")], TRANSFERS)
    ticks = spark.createDataFrame([(1, "c1", "1", T0, 0.0), (2, "c1", "1", T0, 2.0)], PRICE_TICKS)
    dim = spark.createDataFrame(
        [("1", "0xo", "One", "weth", 18.0, False, "adopted", None)],
        "domain string, asset string, domain_name string, asset_name string, asset_decimals double, "
        "is_xerc20 boolean, asset_type string, mainnet_equivalent string",
    )
    out = enrich_transfers_full(current, ticks, reg, dim)
    rows = {r.transfer_id: r for r in out.collect()}
    assert len(rows) == 3
    assert rows["a"].asset_usd_price == 2.0  # equal timestamps: the greatest tick id wins
    assert rows["b"].asset_usd_price is None
    assert rows["c"].router == "0xq"
    assert rows["a"].origin_domain_name == "One"  # same fetch time: the greater payload text wins


def test_legacy_modes(spark):
    from bridgelens.plans.liquidity import fast_volume

    transfers = spark.createDataFrame([transfer("t1", canonical_id="unknown")], TRANSFERS)
    assets = spark.createDataFrame([("c1", "1", "2", "0xl", "k", "0xl", "0xd", 6.0, 6.0)], ASSETS)
    assert fast_volume(transfers, assets).collect()[0].amount is None
    assert fast_volume(transfers, assets, unknown_decimals_as_zero=True).collect()[0].amount == 40000000.0


def test_latency_quantiles_count_values_without_holding_a_group(spark):
    from bridgelens.plans.latency import GROUP, QUANTILES, exact_quantiles

    kinds = ", ".join(f"{c} string" for c in GROUP)
    rows = [("a", None, "1", "t", "2", "d", v % 7 * 10, None if v % 3 else -v) for v in range(40)]
    rows += [("b", "o", "1", "t", "2", None, None, 5)]
    df = spark.createDataFrame(rows, f"{kinds}, ttv long, ttr long")
    got = {r.status: r for r in exact_quantiles(df, QUANTILES).collect()}
    plain = df.groupBy("status").agg(*[_exact_quantile(m, p).cast("long").alias(f"{n}_{m}") for m in ("ttv", "ttr") for n, p in QUANTILES])
    for r in plain.collect():
        assert {c: got[r.status][c] for c in plain.columns} == r.asDict()
    assert "percentile_disc" not in exact_quantiles(df, QUANTILES)._jdf.queryExecution().toString()
