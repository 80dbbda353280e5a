"""Append-only histories, snapshots, the cursor sync and keyed upserts:
replays and retries change nothing, and any split into runs gives the same table."""

import datetime as dt

from pyspark.sql import functions as F
from bridgelens.sources.sync import read_synced, sync_transfers
from bridgelens.sources.tables import QUOTE_RESPONSES, TRANSFERS

T = dt.datetime(2024, 2, 1, 10, 0, 0, 123456)


def quotes(spark, rows):
    return spark.createDataFrame(rows, QUOTE_RESPONSES)


def q(domain, amount, result, status=200, t=T):
    body = None if result is None else '{"jsonrpc":"2.0","id":1,"result":"%s"}' % result
    return (domain, "0xa", amount, t, status, body)


def version(tid, minute, status="XCalled", xcall=1706781600):
    d = dict(transfer_id=tid, status=status, xcall_timestamp=xcall,
             update_time=dt.datetime(2024, 2, 1, 10, minute))
    return tuple(d.get(f.name) for f in TRANSFERS.fields)


def test_sync_in_runs_equals_one_run_and_rerun_is_noop(spark, scratch):
    rows = [version("a", 1), version("b", 2), version("a", 3, "CompletedFast"), version("c", 4, xcall=None),
            version("b", 5, "CompletedSlow"), version("b", 5, "CompletedSlow")]
    whole = spark.createDataFrame(rows, TRANSFERS)
    one = read_synced(spark, sync_transfers(spark, whole, f"{scratch}/one"))
    root = f"{scratch}/runs"
    sync_transfers(spark, spark.createDataFrame(rows[:2], TRANSFERS), root)
    sync_transfers(spark, spark.createDataFrame(rows[:4], TRANSFERS), root)  # cursor skips the first two
    path = sync_transfers(spark, whole, root)
    assert sync_transfers(spark, whole, root) == path  # nothing new: same version
    a = sorted((r.transfer_id, r.status, r.xcall_date) for r in one.collect())
    b = sorted((r.transfer_id, r.status, r.xcall_date) for r in read_synced(spark, path).collect())
    assert a == b == [("a", "CompletedFast", dt.date(2024, 2, 1)), ("b", "CompletedSlow", dt.date(2024, 2, 1)),
                      ("c", "XCalled", None)]


def test_sync_rewrites_only_dates_with_changes(spark, scratch):
    day = 86_400
    first = [version("a", 1, xcall=0), version("b", 2, xcall=5 * day), version("c", 3, xcall=9 * day)]
    table = sync_transfers(spark, spark.createDataFrame(first, TRANSFERS), scratch)
    later = sync_transfers(spark, spark.createDataFrame([*first, version("b", 4, xcall=None), version("d", 5, xcall=day)], TRANSFERS), scratch)
    assert set(table["parts"]) == {"1970-01-01", "1970-01-06", "1970-01-10"}
    assert set(later["parts"]) == {"1970-01-01", "1970-01-02", "1970-01-10", "none"}  # b has moved
    assert all(later["parts"][name] == table["parts"][name] for name in ("1970-01-01", "1970-01-10"))
    assert sorted(r.transfer_id for r in read_synced(spark, later).collect()) == ["a", "b", "c", "d"]


def test_sync_goes_on_from_a_rebuilt_table(spark, scratch):
    def changes(*rows):
        return spark.createDataFrame(list(rows), TRANSFERS)

    sync_transfers(spark, changes(version("a", 1), version("lost", 2)), scratch)
    sync_transfers(spark, changes(version("a", 1), version("b", 2)), scratch, restart=True)
    table = sync_transfers(spark, changes(version("a", 1), version("b", 2), version("c", 3)), scratch)
    assert sorted(r.transfer_id for r in read_synced(spark, table).collect()) == ["a", "b", "c"]


def test_shared_models_follow_input_changes(spark, scratch):
    from bridgelens import jobs
    from bridgelens.sources.tables import Tables
    from comparison import data_dir

    src = Tables(spark, f"{data_dir()}/sf0.001")
    for name in jobs.MODEL_INPUTS:
        src.read(name).write.parquet(f"{scratch}/{name}.parquet")
    first = jobs.shared_models(spark, scratch)
    assert jobs.shared_models(spark, scratch) is first
    n = first.current.count()
    extra = src.transfers.limit(1).withColumn("transfer_id", F.lit("0xnew"))
    extra.write.mode("append").parquet(f"{scratch}/transfers.parquet")
    second = jobs.shared_models(spark, scratch)
    assert second is not first
    assert second.current.count() == n + 1
