"""Flow netting over a timed, weighted edge list.

Each edge (time, src, dst, amount) becomes two legs: what the source chain
sent and what the destination chain received.  One aggregation over the
legs gives both sides of every (bucket, chain) without the two separate
aggregates and full outer join a SQL formulation needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.time import bucket_epoch


def flow_legs(edges: DataFrame, src: str, dst: str, amount: str, keep: Sequence[str]) -> DataFrame:
    """Two rows per edge: ``chain, sent, received`` plus the ``keep`` columns.

    A leg whose amount is NULL still exists, so its group is reported.
    """
    legs = F.array(
        F.struct(F.col(src).alias("chain"), F.col(amount).cast("double").alias("sent"),
                 F.lit(None).cast("double").alias("received")),
        F.struct(F.col(dst).alias("chain"), F.lit(None).cast("double").alias("sent"),
                 F.col(amount).cast("double").alias("received")),
    )
    return edges.select(*keep, F.inline(legs))


def net_flow(
    edges: DataFrame,
    hours: int,
    by: Sequence[str] = ("asset",),
    ts: str = "ts",
    src: str = "src",
    dst: str = "dst",
    amount: str = "amount",
) -> DataFrame:
    """Per (bucket, chain, *by): ``sent``, ``received`` (missing side or NULL = 0) and
    ``net_amount = sent - received``.  Buckets are ``hours`` wide and restart at UTC midnight."""
    with_bucket = edges.withColumn("date", F.timestamp_seconds(bucket_epoch(F.unix_seconds(F.col(ts)), hours)))
    legs = flow_legs(with_bucket, src, dst, amount, ["date", *by])
    return (
        legs.groupBy("date", "chain", *by)
        .agg(F.coalesce(F.sum("sent"), F.lit(0.0)).alias("sent"),
             F.coalesce(F.sum("received"), F.lit(0.0)).alias("received"))
        .withColumn("net_amount", F.col("sent") - F.col("received"))
    )


def hourly_legs(
    edges: DataFrame,
    by: Sequence[str] = (),
    ts: str = "ts",
    src: str = "src",
    dst: str = "dst",
    amount: str = "amount",
) -> DataFrame:
    """Sent and received per (hour epoch ``_h``, chain, *by): the finest grain every
    wider bucket is summed from.  Partial aggregation runs before the shuffle,
    so a hot chain or asset is combined map-side."""
    return (
        flow_legs(
            edges.withColumn("_h", F.floor(F.unix_seconds(F.col(ts)) / 3600).cast("long") * 3600),
            src, dst, amount, ["_h", *by],
        )
        .groupBy("_h", "chain", *by)
        .agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))
    )


def rebucket(hourly: DataFrame, widths: Sequence[int], keys: Sequence[str]) -> DataFrame:
    """Sum hourly legs into every width of ``widths`` (hours, restarting at midnight).

    Output: ``width, bucket`` (epoch seconds), ``day`` (date of the bucket
    start), ``chain``, ``keys``, and ``sent``/``received`` with a missing side as 0.
    """
    widened = hourly.withColumn("width", F.explode(F.array(*[F.lit(int(w)) for w in widths])))
    sod = F.pmod(F.col("_h"), F.lit(86400))
    bucket = F.col("_h") - sod + F.floor(sod / (F.col("width") * 3600)).cast("long") * F.col("width") * 3600
    return (
        widened.withColumn("bucket", bucket)
        .groupBy("width", "bucket", "chain", *keys)
        .agg(F.coalesce(F.sum("sent"), F.lit(0.0)).alias("sent"),
             F.coalesce(F.sum("received"), F.lit(0.0)).alias("received"))
        .withColumn("day", F.to_date(F.timestamp_seconds(F.col("bucket"))))
    )


def bucket_flows(
    edges: DataFrame,
    widths: Sequence[int],
    by: Sequence[str] = (),
    ts: str = "ts",
    src: str = "src",
    dst: str = "dst",
    amount: str = "amount",
) -> DataFrame:
    """Sent and received per (width, bucket, chain, *by) for several bucket widths in one scan.

    The edges are aggregated to hourly legs once; every wider bucket is a sum
    of hourly ones because widths are whole hours and restart at midnight.
    The hourly table is small (chains x assets x hours), so expanding it per
    width costs little.
    """
    return rebucket(hourly_legs(edges, by, ts, src, dst, amount), widths, by)
