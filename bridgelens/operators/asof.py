"""As-of lookup: for each left row, the right row with the greatest
(time, tie-breaker) at or before the left row's time, per key.

Written as a union and a window instead of a range join.  The window is
partitioned by key *and* time bucket, so one hot key is split across many
tasks; each bucket is seeded with the key's last right row of an earlier
bucket, computed on a small per-bucket summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SEED, _RIGHT, _LEFT = 0, 1, 2


def asof_lookup(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_time: str,
    right_time: str,
    right_order: str,
    values: Sequence[str],
    bucket_seconds: int = 86400,
    prefix: str = "",
) -> DataFrame:
    """Attach ``values`` (and the matched time as ``<prefix><right_time>``) to every left row.

    ``left`` keeps all rows and columns; unmatched rows, NULL keys and NULL
    times get NULLs.  ``right`` rows with equal time are ordered by
    ``right_order``, the greatest winning.
    """
    out_time = f"{prefix}{right_time}"
    out_values = [f"{prefix}{v}" for v in values]
    rec = F.struct(
        F.col("_t").alias("t"), F.col("_o").alias("o"), *[F.col(v).alias(v) for v in values]
    )
    r = (
        right.where(F.col(by).isNotNull() & F.col(right_time).isNotNull())
        .select(
            F.col(by).alias("_k"),
            F.col(right_time).cast("long").alias("_t"),
            F.col(right_order).alias("_o"),
            *[F.col(v) for v in values],
        )
        .withColumn("_b", F.floor(F.col("_t") / bucket_seconds))
        .withColumn("_rec", rec)
        .select("_k", "_b", "_t", "_o", "_rec")
    )
    lcols = left.columns
    lk = left.select(
        *lcols,
        F.col(by).alias("_k"),
        F.col(left_time).cast("long").alias("_t"),
    ).withColumn("_b", F.floor(F.col("_t") / bucket_seconds))

    # Last right row of each (key, bucket), then for every bucket the last
    # such row of any earlier bucket: the seed that opens the bucket.
    closing = r.groupBy("_k", "_b").agg(F.max("_rec").alias("_close"))
    wanted = lk.where(F.col("_k").isNotNull() & F.col("_b").isNotNull()).select("_k", "_b").distinct()
    seeds = (
        wanted.join(closing, ["_k", "_b"], "full")
        .withColumn(
            "_seed",
            F.last("_close", ignorenulls=True).over(
                Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .where(F.col("_seed").isNotNull())
        .select("_k", "_b", F.lit(None).cast("long").alias("_t"), F.col("_seed").alias("_rec"))
        .withColumn("_kind", F.lit(_SEED))
    )
    rights = r.select("_k", "_b", "_t", "_rec").withColumn("_kind", F.lit(_RIGHT))
    lefts = lk.withColumn("_kind", F.lit(_LEFT)).withColumn("_rec", F.lit(None).cast(r.schema["_rec"].dataType))
    u = lefts.unionByName(rights, allowMissingColumns=True).unionByName(seeds, allowMissingColumns=True)
    w = (
        Window.partitionBy("_k", "_b")
        .orderBy(F.col("_t").asc_nulls_first(), "_kind", F.col("_rec.o"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = (
        u.withColumn("_m", F.last("_rec", ignorenulls=True).over(w))
        .where(F.col("_kind") == _LEFT)
        .withColumn("_m", F.when(F.col("_k").isNotNull() & F.col("_t").isNotNull(), F.col("_m")))
    )
    return matched.select(
        *lcols,
        F.col("_m.t").alias(out_time),
        *[F.col(f"_m.{v}").alias(o) for v, o in zip(values, out_values)],
    )


def bucket_width(right: DataFrame, by: str, time: str, per_bucket: int = 16, longest: int = 86400) -> int:
    """Seconds per time bucket that put about ``per_bucket`` observations of a key into one,
    so that a lookup compares as many times however dense the observations are."""
    spans = right.where(F.col(time).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), (F.max(time) - F.min(time)).alias("span")
    ).agg(F.sum("n").alias("n"), F.sum("span").alias("span")).collect()[0]
    return max(1, min(longest, per_bucket * spans["span"] // spans["n"])) if spans["n"] else longest


def validity_intervals(right: DataFrame, by: str, time: str, order: str, value: str,
                       bucket_seconds: int = 86400) -> tuple[DataFrame, DataFrame]:
    """Turn point observations into validity intervals for an equi-join as-of lookup.

    Returns ``(intervals, last)``: ``intervals`` holds ``by, _b, _start, _end,
    _v`` for every interval ``[start, end)``, cut at the ends of time buckets, up to
    the end of the key's last bucket; ``last`` holds each key's open-ended final
    observation (``by, _last_start, _last_v``).  Of observations sharing a
    time the greatest ``order`` wins.

    A bucket opens with the last observation before it, so only the observations of one
    bucket are ever put in order together.
    """
    pts = right.where(F.col(by).isNotNull() & F.col(time).isNotNull()).groupBy(by, F.col(time).alias("_start")).agg(
        F.max_by(value, order).alias("_v")
    ).withColumn("_b", F.floor(F.col("_start") / bucket_seconds))
    closing = pts.groupBy(by, "_b").agg(F.max(F.struct("_start", "_v")).alias("_l"))
    following = F.lead("_b").over(Window.partitionBy(by).orderBy("_b"))
    opening = closing.withColumn("_next", following).where(F.col("_next").isNotNull()).select(
        by, F.explode(F.sequence(F.col("_b") + 1, F.col("_next"))).alias("_b"), "_l._start", "_l._v"
    )
    end = F.lead("_start").over(Window.partitionBy(by, "_b").orderBy("_start"))
    intervals = pts.unionByName(opening).select(
        by, "_b", "_start", F.coalesce(end, (F.col("_b") + 1) * bucket_seconds).alias("_end"), "_v"
    )
    last = pts.groupBy(by).agg(F.max(F.struct("_start", "_v")).alias("_l")).select(
        by, F.col("_l._start").alias("_last_start"), F.col("_l._v").alias("_last_v")
    )
    return intervals, last


def asof_by_intervals(
    left: DataFrame,
    intervals: DataFrame,
    last: DataFrame,
    by: str,
    left_time: str,
    out_time: str,
    out_value: str,
    bucket_seconds: int = 86400,
    broadcast: bool = True,
) -> DataFrame:
    """As-of lookup as equi-joins: a left row meets one row that lists the observations of
    its own (key, time bucket), plus its key's open-ended last observation.

    ``bucket_seconds`` must be that of the intervals.  With ``broadcast`` the lists are
    shipped to every task and the left side is never shuffled; two numbers per observation
    take a small part of the memory of a row each.  Streaming DataFrames can use this too.
    """
    lists = intervals.groupBy(F.col(by).alias("_ik"), F.col("_b").alias("_ib")).agg(
        F.sort_array(F.collect_list(F.struct("_start", "_v"))).alias("_l")
    ).select("_ik", "_ib", F.col("_l._start").alias("_starts"), F.col("_l._v").alias("_values"))
    ls = last.select(F.col(by).alias("_lk"), "_last_start", "_last_v")
    if broadcast:
        lists, ls = F.broadcast(lists), F.broadcast(ls)
    lt = left.withColumn("_lb", F.floor(F.col(left_time) / bucket_seconds))
    j = lt.join(lists, (lt[by] == lists["_ik"]) & (lt["_lb"] == lists["_ib"]), "left")
    j = j.join(ls, (j[by] == ls["_lk"]) & (j[left_time] >= ls["_last_start"]), "left")
    j = j.withColumn("_at", F.size(F.filter("_starts", lambda start: start <= F.col(left_time))) - 1)
    return j.select(
        *[F.col(c) for c in left.columns],
        F.coalesce(F.get("_starts", F.col("_at")), "_last_start").alias(out_time),
        F.coalesce(F.get("_values", F.col("_at")), "_last_v").alias(out_value),
    )
