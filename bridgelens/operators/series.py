"""Ledgers over keyed event series: running totals, bucketed closing
balances and dense (gap-filled) series.

Windows that must order a whole key's history are split: a key's events
are grouped into coarse time slices, slice totals are accumulated on the
small per-slice table, and each slice's events are ordered on their own
with the slice's opening level added.  A key that holds a third of all
rows is therefore spread over as many tasks as it has slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    out: str = "running_total",
    slice_seconds: int = 86400,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same key with ``time`` <= this row's.

    Rows with equal time share one value (a RANGE frame).  NULL values add
    nothing.  ``time`` is epoch seconds.
    """
    keys = list(keys)
    sliced = df.withColumn("_slice", F.floor(F.col(time) / slice_seconds))
    totals = sliced.groupBy(*keys, "_slice").agg(F.sum(value).alias("_slice_total"))
    opening = totals.withColumn(
        "_opening",
        F.coalesce(
            F.sum("_slice_total").over(
                Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0.0),
        ),
    ).drop("_slice_total")
    within = Window.partitionBy(*keys, "_slice").orderBy(time).rangeBetween(Window.unboundedPreceding, 0)
    # Null-safe key match: NULL keys form their own series, as a window partition would.
    opening = opening.select(*[F.col(k).alias(f"_o_{k}") for k in keys], "_slice", "_opening") \
        .withColumnRenamed("_slice", "_o__slice")
    cond = [sliced[k].eqNullSafe(opening[f"_o_{k}"]) for k in keys] + [sliced["_slice"] == opening["_o__slice"]]
    joined = sliced.join(opening, cond, "left").drop(*[f"_o_{k}" for k in keys], "_o__slice")
    return (
        joined.withColumn(out, F.col("_opening") + F.coalesce(F.sum(value).over(within), F.lit(0.0)))
        .drop("_slice", "_opening")
    )


def bucket_ledger(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    value: str,
) -> DataFrame:
    """Per (key, bucket) with rows: ``net_movement`` (sum of the bucket) and
    ``closing_balance`` (cumulative sum through the bucket's end).

    The bucket's level is taken once after its last event, never by adding
    up per-event running balances.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.groupBy(*keys, bucket)
        .agg(F.sum(value).alias("net_movement"))
        .withColumn("closing_balance", F.sum(F.coalesce("net_movement", F.lit(0.0))).over(w))
    )


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    unit: str,
    flows: Sequence[str] = (),
    end: str | None = None,
) -> DataFrame:
    """Make a sparse keyed series dense from each key's first bucket to its last.

    ``bucket`` is a date (``unit='day'``) or an hour-aligned timestamp
    (``unit='hour'``).  Each row is expanded to cover the buckets up to the
    key's next row, or through ``end`` (a column holding the key's last
    bucket) for the key's final row.  Every other column carries into the
    gap rows, except ``flows``, which are NULL there.  No join and no second
    window pass is needed.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(bucket)
    nxt = F.lead(bucket).over(w)
    if unit == "day":
        step = F.expr("INTERVAL 1 DAY")
        prev_of_next = F.date_sub(nxt, 1)
    elif unit == "hour":
        step = F.expr("INTERVAL 1 HOUR")
        prev_of_next = nxt - F.expr("INTERVAL 1 HOUR")
    else:
        raise ValueError(f"unit must be 'day' or 'hour', not {unit!r}")
    last = F.coalesce(prev_of_next, F.col(end) if end is not None else F.col(bucket))
    expanded = df.withColumn("_last", last).withColumn(
        "_b", F.explode(F.sequence(F.col(bucket), F.col("_last"), step))
    )
    first = F.col("_b") == F.col(bucket)
    out = [
        (F.when(first, F.col(c)).alias(c) if c in flows else F.col(c))
        for c in df.columns
        if c not in (bucket, end)
    ]
    return expanded.select(*out, F.col("_b").alias(bucket))
