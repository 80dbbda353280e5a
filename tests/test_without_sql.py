"""Jobs with no exact SQL statement: approximations within their stated error,
and laws the results must keep."""

import math

from pyspark.sql import functions as F

from bridgelens import jobs
from comparison import data_dir


def test_approx_quantiles_within_rank_error(spark):
    base = f"{data_dir()}/sf0.01"
    approx = jobs.latency_quantiles_approx(spark, base)
    exact = jobs.latency_daily(spark, base)
    keys = ["status", "origin_transacting_asset", "origin_domain", "destination_transacting_asset",
            "destination_domain", "xcall_date"]
    assert approx.count() == exact.count()
    m = jobs.Models(spark, base)
    from bridgelens.plans.latency import latency_rows
    import datetime as dt

    rows = latency_rows(m.enriched, dt.date(2024, 3, 31))
    values = {}
    for r in rows.select(*keys, "ttv").where(F.col("ttv").isNotNull()).collect():
        values.setdefault(tuple(r[k] for k in keys), []).append(r.ttv)
    probs = {"median": 0.5, "per10th": 0.1, "per80th": 0.8, "per90th": 0.9, "per95th": 0.95, "per99th": 0.99}
    for r in approx.collect():
        vals = sorted(values.get(tuple(r[k] for k in keys), []))
        for name, p in probs.items():
            got = r[f"{name}_ttv"]
            if not vals:
                assert got is None
                continue
            n = len(vals)
            target = max(1, math.ceil(p * n))
            allowed = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, "value must occur in the group"
            assert min(abs(k - target) for k in ranks) <= allowed


def test_unique_senders_within_five_percent(spark):
    base = f"{data_dir()}/odd"
    approx = {(r.day, r.origin_domain, r.destination_domain): r.senders
              for r in jobs.unique_senders_approx(spark, base).collect()}
    cur = jobs.Models(spark, base).current
    exact = cur.groupBy(F.to_date(F.timestamp_seconds("xcall_timestamp")).alias("day"), "origin_domain",
                        "destination_domain").agg(F.count_distinct(F.lower("xcall_tx_origin")).alias("n"))
    for r in exact.collect():
        got = approx[(r.day, r.origin_domain, r.destination_domain)]
        if r.n <= 20:
            assert got == r.n
        else:
            assert abs(got - r.n) <= 0.05 * r.n


def test_locks_equal_releases_per_key(spark):
    df = jobs.lock_and_release(spark, f"{data_dir()}/odd")
    for r in df.groupBy("router", "domain", "asset").agg(F.sum("locked").alias("l"), F.sum("released").alias("r")).collect():
        assert math.isclose(r.l, r.r, rel_tol=1e-9, abs_tol=1e-9)


def test_dense_series_have_no_gaps(spark):
    df = jobs.gap_filled_liquidity_daily(spark, f"{data_dir()}/odd")
    spans = df.groupBy("router", "domain", "asset").agg(
        F.count("*").alias("n"), F.datediff(F.max("day"), F.min("day")).alias("d"))
    assert spans.where(F.col("n") != F.col("d") + 1).count() == 0


def test_pathway_coverage_flags_are_consistent(spark):
    rows = jobs.pathway_coverage(spark, f"{data_dir()}/sf0.001").collect()
    assert rows
    for r in rows:
        assert r.possible == (r.routers > 0)
        assert r.working == (r.transfers > 0)
        assert r.skipped == (r.possible and not r.working)


def test_hourly_and_daily_pool_totals_agree(spark):
    base = f"{data_dir()}/sf0.001"
    hourly = jobs.swap_volume(spark, base).agg(F.sum("volume"), F.sum("trades")).collect()[0]
    daily = jobs.daily_pool_tvl(spark, base).agg(F.sum("volume"), F.sum("trades")).collect()[0]
    assert math.isclose(hourly[0], daily[0], rel_tol=1e-9) and hourly[1] == daily[1]


def test_nightly_then_full_refresh_spare_histories(spark, scratch):
    import datetime as dt

    from bridgelens.build import nightly_build

    base = f"{data_dir()}/sf0.001"
    as_of = dt.datetime(2024, 3, 31, 23, 59, 59, tzinfo=dt.timezone.utc)
    first = {r.model: r.rows for r in nightly_build(spark, base, scratch, as_of).collect()}
    second = {r.model: r.rows for r in nightly_build(spark, base, scratch, as_of, full_refresh=True).collect()}
    assert first["slippage_history"] == second["slippage_history"] > 0
    assert first["slippage_history_copy"] == second["slippage_history_copy"] == first["slippage_history"]
    assert first["pools_history"] == second["pools_history"]  # same as_of: the snapshot is replaced, not added
    assert first["enriched_transfers"] == second["enriched_transfers"] == first["transfers_current"]
    assert {"dated_transfers", "router_activity", "transfers_with_balances", "slippage_curve"} <= set(first)


def test_funds_in_flight_return_to_zero(spark):
    from pyspark.sql import Window

    df = jobs.router_utilisation_hourly(spark, f"{data_dir()}/sf0.001")
    key = Window.partitionBy("router", "domain", "asset")
    df = df.withColumn("_scale", F.greatest(F.lit(1.0), F.max(F.abs("in_flight")).over(key)))
    last = df.withColumn("_r", F.row_number().over(key.orderBy(F.col("hour").desc()))).where("_r = 1")
    # Sums of the same amounts in another order leave only rounding residue.
    assert all(abs(r.in_flight) <= 1e-9 * r._scale for r in last.collect())
    assert df.where(F.col("in_flight") < -1e-9 * F.col("_scale")).count() == 0


def test_later_models_of_a_build_read_the_written_ones(spark):
    import datetime as dt
    from concurrent.futures import Future
    from types import SimpleNamespace

    from bridgelens.build import _table_models

    m = jobs.Models(spark, f"{data_dir()}/sf0.001")
    written = Future()
    written.set_result(jobs.latency_daily(spark, f"{data_dir()}/sf0.001"))
    later = SimpleNamespace(tables=m.tables, token_dim=m.token_dim, built={"latency_daily": written})  # no transfers
    as_of = dt.datetime(2024, 3, 31, tzinfo=dt.timezone.utc)
    build = {name: build for name, build, _ in _table_models(as_of.date(), as_of)}["latency_labeled"]
    assert build(later).count() == written.result().count() > 0
