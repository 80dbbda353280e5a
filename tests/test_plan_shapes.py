"""Physical-plan checks: no Python evaluation, no Cartesian products over
facts, filters reaching the scan, and netting reading its input once."""

import re

import pytest

from bridgelens import jobs
from comparison import data_dir


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["enrich_transfers", "daily_netting", "latency_daily", "daily_tvl",
                                  "router_metrics", "bridge_net_flow_hourly", "running_liquidity"])
def test_no_python_and_no_cartesian(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, f"{data_dir()}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert bad not in plan


def test_netting_reads_the_enriched_table_once(spark):
    m = jobs.Models(spark, f"{data_dir()}/sf0.001")
    from bridgelens.plans.flows import daily_netting

    df = daily_netting(m.edges)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("+- == Initial Plan ==")[0]
    assert len(re.findall(r"Scan parquet", final)) == 1
    assert "usd_amount" in final  # the scan is of the written enriched table


def test_latency_window_filter_reaches_the_scan(spark):
    m = jobs.Models(spark, f"{data_dir()}/sf0.001")
    from bridgelens.plans.latency import latency_daily
    import datetime as dt

    df = latency_daily(m.enriched, dt.date(2024, 3, 31))
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(xcall_timestamp", plan)


def test_price_lookup_broadcasts_small_interval_tables(spark):
    from bridgelens.plans.transfers import PriceLookup

    m = jobs.Models(spark, f"{data_dir()}/sf0.001")
    lookup = PriceLookup(m.tables.price_ticks)
    assert lookup.broadcastable
    plan = executed_plan(lookup.attach(m.current))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_price_lookup_paths_agree(spark):
    from bridgelens.plans.transfers import PriceLookup

    m = jobs.Models(spark, f"{data_dir()}/odd")
    cols = ["transfer_id", "asset_usd_price", "price_timestamp"]
    small = PriceLookup(m.tables.price_ticks)
    large = PriceLookup(m.tables.price_ticks, max_broadcast_rows=0)
    assert small.broadcastable and not large.broadcastable
    a = sorted(tuple(r) for r in small.attach(m.current).select(*cols).collect())
    b = sorted(tuple(r) for r in large.attach(m.current).select(*cols).collect())
    assert a == b


def test_price_lookup_ships_one_row_for_many_ticks(spark):
    from pyspark.sql import functions as F

    from bridgelens.operators.asof import asof_by_intervals, bucket_width, validity_intervals

    # Made up for the test: 20,000 ticks of one asset, one every four seconds.
    ticks = spark.range(20_000).select(F.lit("a").alias("k"), (F.col("id") * 4).alias("t"), "id", F.col("id").cast("double").alias("price"))
    calls = spark.range(0, 90_000, 7).select(F.lit("a").alias("k"), F.col("id").alias("at"))
    width = bucket_width(ticks, "k", "t")
    assert width == 63
    found = asof_by_intervals(calls, *validity_intervals(ticks, "k", "t", "id", "price", width), "k", "at", "time", "price", width)
    assert found.where(F.col("price") != F.least(F.floor(F.col("at") / 4), F.lit(19_999))).count() == 0
    assert found.count() == calls.count()
    plan = executed_plan(found).split("+- == Initial Plan ==")[0]
    assert "collect_list" in plan and "_end" not in plan.split("BroadcastHashJoin")[1][:300]


def test_enriched_rows_are_not_sorted_again(spark):
    from unittest.mock import patch

    from bridgelens.sources.sinks import materialize

    plans = {}

    def watched(df, path):
        plans[path.rsplit("/", 1)[1]] = df._jdf.queryExecution().optimizedPlan().toString()
        return materialize(df, path)

    with patch("bridgelens.jobs.materialize", watched):
        jobs.Models(spark, f"{data_dir()}/sf0.001").enriched
    assert "Sort [xcall_timestamp" in plans["current_transfers"]
    assert "RepartitionByExpression [transfer_id" in plans["current_transfers"]
    assert "Sort [xcall_timestamp" not in plans["enriched_transfers"]


@pytest.mark.parametrize("name, unread", [("dated_transfers", "canonical_id"), ("stuck_transfers", "relayer_fees"),
                                          ("bridge_net_flow_hourly", "relayer_fees")])
def test_single_reads_pick_current_rows_from_few_columns(spark, name, unread):
    from unittest.mock import patch

    with patch("bridgelens.jobs._SHARED", {}):
        plan = executed_plan(getattr(jobs, name)(spark, f"{data_dir()}/sf0.001")).split("+- == Initial Plan ==")[0]
    assert "update_time" in plan and unread not in plan
    assert len(re.findall(r"Scan parquet \[[^\]]*update_time", plan)) == 1


def test_router_metrics_enrich_without_writing_whole_transfers(spark):
    m = jobs.Models(spark, f"{data_dir()}/sf0.001")
    assert "usd_amount" in m.enriched_once.columns
    assert not {"current", "enriched"} & set(m.__dict__)
