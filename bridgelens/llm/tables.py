"""Written intermediates and connected components, shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgelens.session import run_folder


def frugal(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The same function of batches, which leaves no freed memory with Arrow.

    Arrow keeps what it frees for later use.  A Python worker outlives its task, so this
    would add up with the memory of the jobs after it.
    """

    @wraps(run)
    def spared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in run(batches):
            yield batch
            batch = None
            pa.default_memory_pool().release_unused()
        pa.default_memory_pool().release_unused()

    return spared


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    The plan starts anew from the files, so nothing before them is run again,
    also when executors are lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Smallest vertex that each vertex of ``edges`` (a, b) can reach.

    Returns ``id`` and ``root`` for every vertex with an edge.  Each round points
    every vertex at its smallest neighbour, shortens the chains of pointers by
    doubling and contracts the edges, so the number of vertices at least halves.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, found = written(edges, "component_edges"), None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root"))
        up = written(up.select("id", F.least("id", "root").alias("root")), "component_pointers")
        while True:
            above = up.select(F.col("id").alias("root"), F.col("root").alias("top"))
            up = written(up.join(above, "root").select("id", F.col("top").alias("root"), (F.col("top") < F.col("root")).alias("moved")), "component_pointers")
            if up.where("moved").isEmpty():
                break
        up = up.select("id", "root")
        if found is None:
            found = up
        else:
            above = up.select(F.col("id").alias("root"), F.col("root").alias("top"))
            found = found.join(above, "root", "left").select("id", F.coalesce("top", "root").alias("root"))
        low, high = up.select(F.col("id").alias("a"), F.col("root").alias("x")), up.select(F.col("id").alias("b"), F.col("root").alias("y"))
        edges = edges.join(low, "a").join(high, "b").where("x <> y")
        edges = written(edges.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(), "component_edges")
        found = written(found, "component_roots")
    return found if found is not None else edges.select(F.col("a").alias("id"), F.col("b").alias("root"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bounded_sample(rows: DataFrame, most: int, *keys: str) -> DataFrame:
    """About ``most`` rows, and never more, chosen by a hash of ``keys``.

    Of rows with equal keys one counts and one can be chosen.  The same rows give the
    same sample in any order.  They are thinned out where they lie, so no task holds
    more than its share.
    """
    place = F.xxhash64(*keys)
    total = max(1, rows.select(place.alias("place")).distinct().count())
    share = min(1.0, 1.1 * most / total + 20 / total)
    thinned = rows.where(F.pmod(place, F.lit(1 << 30)) < int(share * (1 << 30)))
    return thinned.dropDuplicates(list(keys)).orderBy(place, *keys).limit(most)


def rewrite_texts(rows: DataFrame, change: Callable[[list[str | None]], list[str | None]], text_col: str) -> DataFrame:
    """All rows and columns, with the texts changed a batch at a time."""
    at = rows.columns.index(text_col)

    def run(batches):
        for batch in batches:
            new = pa.array(change(batch.column(at).to_pylist()), batch.column(at).type)
            yield pa.RecordBatch.from_arrays([new if i == at else c for i, c in enumerate(batch.columns)], batch.schema.names)

    return rows.mapInArrow(frugal(run), rows.schema)


def keep_texts(rows: DataFrame, keep: Callable[[pa.Array], list[bool]], text_col: str) -> DataFrame:
    """The rows whose texts ``keep`` accepts, with all their columns."""
    at = rows.columns.index(text_col)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(keep(batch.column(at)), pa.bool_()))

    return rows.mapInArrow(frugal(run), rows.schema)
