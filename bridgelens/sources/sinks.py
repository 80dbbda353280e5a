"""Writers: tables, views and written intermediates that cut lineage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists",
                sort_within: Sequence[str] = ()) -> None:
    """Materialise a model as Parquet, optionally partitioned and sorted within each
    file (for row-group pruning; no global sort).  By default the target must not
    exist yet: builds write new folders instead of replacing old ones."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to a new folder ``path`` and read it back.

    Readers then share one computation, lineage is cut, and the planner sees
    the real (file) size, so a small result is broadcast by Spark's own size
    check while a large one is joined with a shuffle.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view for SQL and dashboards, and return it."""
    df.createOrReplaceTempView(name)
    return df


def read_view(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)
