"""Operators against brute-force versions on small generated inputs."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bridgelens.operators import asof_lookup, bucket_ledger, fill_gaps, net_flow, running_total
from bridgelens.operators.netting import bucket_flows


def brute_asof(left, right):
    out = {}
    for lid, key, t in left:
        best = None
        for rid, rkey, rt, price in right:
            if key is not None and t is not None and rkey == key and rt <= t:
                if best is None or (rt, rid) > (best[0], best[1]):
                    best = (rt, rid, price)
        out[lid] = None if best is None else (best[0], best[2])
    return out


keys = st.sampled_from(["a", "b", None])
times = st.one_of(st.none(), st.integers(min_value=0, max_value=10 * 86400))


@settings(max_examples=15, deadline=None)
@given(
    left=st.lists(st.tuples(keys, times), min_size=1, max_size=25),
    right=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 10 * 86400), st.floats(0, 10)), max_size=25),
)
def test_asof_matches_brute_force(spark, left, right):
    lrows = [(i, k, t) for i, (k, t) in enumerate(left)]
    rrows = [(i, k, t, p) for i, (k, t, p) in enumerate(right)]
    ldf = spark.createDataFrame(lrows, "lid int, key string, t long")
    rdf = spark.createDataFrame(rrows, "rid int, key string, ts long, price double")
    got = {
        r.lid: (None if r.m_ts is None else (r.m_ts, r.m_price))
        for r in asof_lookup(ldf, rdf, "key", "t", "ts", "rid", ["price"], bucket_seconds=86400, prefix="m_").collect()
    }
    assert got == brute_asof(lrows, rrows)


def test_running_total_equal_times_share_and_slices_join_up(spark):
    # One hot key spread over several days, two events at the same second.
    rows = [("k", 0, 1.0), ("k", 10, 2.0), ("k", 10, 3.0), ("k", 86400 + 5, -1.0), ("k", 3 * 86400, None),
            ("j", 5, 7.0), (None, 1, 1.0), (None, 2, 1.0)]
    df = spark.createDataFrame(rows, "k string, t long, v double")
    got = sorted((r.k or "", r.t, r.running_total) for r in running_total(df, ["k"], "t", "v").collect())
    expect = []
    for k, t, _ in rows:
        expect.append((k or "", t, sum(v for kk, tt, v in rows if kk == k and tt <= t and v is not None)))
    assert got == sorted(expect)


def test_bucket_ledger_law(spark):
    rows = [("r", "2024-01-01", 10.0), ("r", "2024-01-01", -3.0), ("r", "2024-01-03", 5.0), ("s", "2024-01-02", 1.0)]
    df = spark.createDataFrame(rows, "k string, d string, v double").withColumn("d", F.to_date("d"))
    out = {(r.k, str(r.d)): (r.net_movement, r.closing_balance) for r in bucket_ledger(df, ["k"], "d", "v").collect()}
    assert out == {("r", "2024-01-01"): (7.0, 7.0), ("r", "2024-01-03"): (5.0, 12.0), ("s", "2024-01-02"): (1.0, 1.0)}


def test_fill_gaps_carries_levels_and_nulls_flows(spark):
    # Add 100 on day 1, remove 30 on day 4: 100, 100, 100, 70.
    rows = [("k", dt.date(2024, 1, 1), 100.0, 100.0), ("k", dt.date(2024, 1, 4), -30.0, 70.0)]
    df = spark.createDataFrame(rows, "k string, day date, net double, level double")
    out = sorted((r.day.day, r.net, r.level) for r in fill_gaps(df, ["k"], "day", "day", flows=["net"]).collect())
    assert out == [(1, 100.0, 100.0), (2, None, 100.0), (3, None, 100.0), (4, -30.0, 70.0)]


def test_fill_gaps_hourly(spark):
    rows = [("k", dt.datetime(2024, 1, 1, 22), 1.0), ("k", dt.datetime(2024, 1, 2, 1), 2.0)]
    df = spark.createDataFrame(rows, "k string, hour timestamp, v double")
    out = sorted((r.hour.hour, r.v) for r in fill_gaps(df, ["k"], "hour", "hour", flows=["v"]).collect())
    assert out == [(0, None), (1, 2.0), (22, 1.0), (23, None)]


def _edges(spark, n=300, seed=7):
    rnd = random.Random(seed)
    chains, assets = ["A", "B", "C", None], ["x", "y", None]
    rows = []
    for i in range(n):
        src = rnd.choice(chains)
        dst = rnd.choice([c for c in chains if c != src])
        amt = None if rnd.random() < 0.05 else round(rnd.uniform(1, 100), 2)
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randrange(0, 3 * 24 * 60))
        rows.append((ts, src, dst, rnd.choice(assets), amt))
    return spark.createDataFrame(rows, "ts timestamp, src string, dst string, asset string, amount double")


def test_net_flow_conserves_per_bucket_and_asset(spark):
    nf = net_flow(_edges(spark), 6)
    sums = nf.groupBy("date", "asset").agg(F.sum("net_amount").alias("s")).collect()
    assert all(abs(r.s) < 1e-6 for r in sums)


def test_wider_buckets_equal_summed_hourly(spark):
    edges = _edges(spark)
    multi = bucket_flows(edges, [1, 9], ["asset"])
    direct = net_flow(edges, 9).select("date", "chain", "asset", "sent", "received")
    a = {(r.bucket, r.chain, r.asset): (round(r.sent, 6), round(r.received, 6))
         for r in multi.where("width = 9").collect()}
    b = {(int(r.date.replace(tzinfo=dt.timezone.utc).timestamp()), r.chain, r.asset): (round(r.sent, 6), round(r.received, 6))
         for r in direct.collect()}
    assert a == b


def test_label_falls_back_and_never_multiplies(spark):
    from bridgelens.operators.joins import label

    df = spark.createDataFrame([("1",), ("2",), (None,)], "d string")
    names = spark.createDataFrame([("1", "One"), ("1", "Uno")], "id string, name string")
    out = sorted((r.d or "", r.name) for r in label(df, "d", names, "id", "name", "name", fallback="d").collect())
    assert out == [("", None), ("1", "One"), ("2", "2")]


def test_patch_dimension(spark):
    from bridgelens.operators.joins import patch_dimension

    base = spark.createDataFrame([(1, "Eth"), (2, "Arb"), (2, "Arb")], "chainid long, name string")
    over = spark.createDataFrame([(1, "Ethereum")], "chainid long, name string")
    extra = spark.createDataFrame([(99, "Other")], "chainid long, name string")
    out = sorted(tuple(r) for r in patch_dimension(base, over, "chainid", ["name"], extra).collect())
    assert out == [(1, "Ethereum"), (2, "Arb"), (99, "Other")]


@settings(max_examples=12, deadline=None)
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["hot", "hot", "hot", "cold", None]),
                  st.integers(0, 5 * 86400), st.one_of(st.none(), st.floats(-100, 100))),
        min_size=1, max_size=40),
    slice_hours=st.sampled_from([1, 6, 24]),
)
def test_running_total_matches_brute_force(spark, rows, slice_hours):
    df = spark.createDataFrame(rows, "k string, t long, v double")
    out = running_total(df, ["k"], "t", "v", slice_seconds=slice_hours * 3600).collect()
    got = sorted((r.k or "", r.t, r.running_total) for r in out)
    exp = sorted(
        (k or "", t, sum(v for kk, tt, v in rows if kk == k and tt <= t and v is not None))
        for k, t, _ in rows
    )
    assert [g[:2] for g in got] == [e[:2] for e in exp]
    assert all(abs(g[2] - e[2]) <= 1e-6 for g, e in zip(got, exp))


@settings(max_examples=10, deadline=None)
@given(
    edges=st.lists(
        st.tuples(st.integers(0, 2 * 86400), st.sampled_from(["A", "B", None]), st.sampled_from(["B", "C"]),
                  st.sampled_from(["x", None]), st.one_of(st.none(), st.floats(0, 1000))),
        min_size=1, max_size=30),
    hours=st.sampled_from([1, 6, 9, 24]),
)
def test_net_flow_matches_brute_force(spark, edges, hours):
    rows = [(dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s), a, b, asset, v) for s, a, b, asset, v in edges]
    df = spark.createDataFrame(rows, "ts timestamp, src string, dst string, asset string, amount double")
    got = {(r.date, r.chain, r.asset): r.net_amount for r in net_flow(df, hours).collect()}
    exp = {}
    for ts, a, b, asset, v in rows:
        day = ts.replace(hour=0, minute=0, second=0)
        start = day + dt.timedelta(hours=(ts.hour // hours) * hours)
        for chain, sign in ((a, 1), (b, -1)):
            exp[(start, chain, asset)] = exp.get((start, chain, asset), 0.0) + sign * (v or 0.0)
    assert set(got) == set(exp)
    assert all(abs(got[k] - exp[k]) <= 1e-6 for k in exp)
