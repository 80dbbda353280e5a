"""The tree of conversations that start alike, with totals of every subtree.

A node stands for the first turns that some conversations share.  Totals are rolled up
by centroid decomposition, so that long branches take no longer than bushy ones: each
round finds a node in every component whose removal leaves no part with more than half
the weight, adds the totals below it to all nodes from it to the component's top, and
goes on with the parts.  Each part is a component of the next round, and every round
handles all of them at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
# Ids that one row of an id list covers before lists are joined.
LIST_SPAN = 4096


def _node(*parts: str | Column) -> Column:
    """Two hashes of 64 bits, enough to tell any two beginnings apart."""
    return F.struct(F.xxhash64(*parts).alias("x"), F.xxhash64(F.lit("second"), *parts).alias("y"))


def places(turns: DataFrame, everyone: DataFrame) -> DataFrame:
    """One row per conversation and number of first turns, from none to all.

    ``node`` names the beginning that the conversation has there and ``parent`` the one
    a turn shorter.  The name combines a hash of every turn and its position.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turns = turns.withColumn("depth", F.row_number().over(order).cast("long"))
    turns = turns.select("conv_id", "depth", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), _node("depth", "role", "text").alias("own"))
    before = Window.partitionBy("conv_id").orderBy("depth")
    x, y = (F.expr(f"bit_xor(own.{c})").over(before) for c in "xy")
    turns = turns.withColumn("node", F.struct(x.alias("x"), y.alias("y")))
    above = F.struct(*[F.col(f"node.{c}").bitwiseXOR(F.col(f"own.{c}")).alias(c) for c in "xy"])
    lengths = turns.groupBy("conv_id").agg(F.max("depth").alias("turns"))
    top = F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    roots = everyone.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"), top.alias("node"), F.lit(None).cast("struct<x: bigint, y: bigint>").alias("parent"))
    rows = roots.unionByName(turns.select("conv_id", "depth", "words", "node", above.alias("parent")))
    return rows.join(lengths, "conv_id", "left").withColumn("turns", F.coalesce("turns", F.lit(0).cast("long")))


def roll_up(nodes: DataFrame, paths: DataFrame, totals: list[str]) -> DataFrame:
    """Sum each column of ``totals`` over the subtree of every node.

    ``nodes`` has ``node``, ``conv_id`` (a conversation through it), ``depth`` and
    ``weight``: any amount of at least 1 a node, summed over its subtree.  ``paths``
    tells the ``node`` and ``parent`` of each ``conv_id`` at each ``depth``.
    """
    root = F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    open_ = nodes.select("node", "conv_id", "depth", "weight", *totals, root.alias("top"))
    steps = paths.select("conv_id", F.col("depth").alias("step"), F.col("node").alias("child"), F.col("parent").alias("centre"))
    gains = []
    while True:
        # Nodes with more than half their component's weight below lead to its centroid.
        sizes = open_.groupBy("top").agg(F.max("weight").alias("size"))
        trunk = open_.join(sizes, "top").where("2 * weight > size")
        centres = trunk.groupBy("top", "size").agg(F.max(F.struct("depth", "node", "weight")).alias("c"))
        centres = centres.select("top", "size", F.col("c.node").alias("centre"), (F.col("c.depth") + 1).alias("step"), F.col("c.weight").alias("cut"))
        found = open_.join(centres, "top").join(steps, ["conv_id", "step", "centre"], "left")
        # A node below the centroid belongs to the part of the child it descends from.
        below = F.col("child").isNotNull() & (F.col("depth") >= F.col("step"))
        found = found.select("node", "conv_id", "depth", "weight", *totals, "top", "cut", F.when(below, F.col("child")).alias("child"), (F.col("node") == F.col("centre")).alias("is_centre"), (F.col("weight") * 2 > F.col("size")).alias("on_trunk"))
        found = written(found, "conversation_parts")
        under = found.where("is_centre or child is not null").groupBy("top").agg(*[F.sum(t).alias(t) for t in totals])
        gains.append(found.where("on_trunk").select("top", "node").join(under, "top").select("node", *totals))
        weight = F.when(F.col("on_trunk") & F.col("child").isNull(), F.col("weight") - F.col("cut")).otherwise(F.col("weight"))
        open_ = found.where("not is_centre").select("node", "conv_id", "depth", weight.alias("weight"), *totals, F.coalesce("child", "top").alias("top"))
        if open_.isEmpty():
            return reduce(DataFrame.unionByName, gains).groupBy("node").agg(*[F.sum(t).alias(t) for t in totals])


def prefix_tree(turns: DataFrame, everyone: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All beginnings that conversations have, as a tree, and where each one ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; more columns are left
    aside.  Turns are ordered by ``turn``, NULL first, then role and text; repeated rows
    are turns of their own.  NULL roles and texts count as empty ones, and rows with a
    NULL ``conv_id`` not at all.  ``everyone`` lists the ``conv_id`` of all
    conversations, if some have no turns.

    The first table has a row per node: ``conv_id``, the smallest of the ``n_convs``
    conversations that start so; ``depth``, the number of turns; ``parent_conv_id``
    (NULL for the root, where no turn is shared); ``n_children``; ``n_leaves``, nodes
    without children in its subtree; and ``saved_tokens``, the words of shared turns in
    its subtree that need not be read again.  The second table has a row per
    conversation: ``conv_id`` and ``depth`` of the node where it ends, and ``ended``,
    its own id.  Without conversations both are empty.
    """
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    ids = turns.select("conv_id") if everyone is None else everyone.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null")
    paths = written(places(turns, ids.distinct()), "conversation_places")
    # The weight of a node is the number of turns from it on, over its conversations.
    nodes = paths.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"), F.sum(F.col("turns") - F.col("depth") + 1).alias("weight"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    nodes = written(nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words")), "conversation_nodes")
    ends = paths.where("depth = turns").select("node", F.col("conv_id").alias("ended"))
    ends = ends.join(nodes.select("node", "conv_id", "depth"), "node").select("conv_id", "depth", "ended")
    if nodes.isEmpty():
        sums = nodes.select("node", "n_leaves", "saved_tokens")
    else:
        sums = roll_up(nodes, paths.select("conv_id", "depth", "node", "parent"), ["n_leaves", "saved_tokens"])
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.drop("n_leaves", "saved_tokens").join(sums, "node").join(above, "parent", "left")
    return tree.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), ends


def id_list_digests(rows: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """SHA-256 of each group's distinct ids, ascending and joined by commas (``sha256``).

    Ids are first joined in lists of bounded length.  A digest reads its lists one
    after another, so no group is ever held whole.
    """
    span = F.floor(F.col(id_col) / LIST_SPAN)
    lists = rows.groupBy(*keys, span.alias("span")).agg(F.concat_ws(",", F.sort_array(F.collect_set(id_col)).cast("array<string>")).alias("ids"))
    lists = lists.repartition(*keys).sortWithinPartitions(*keys, "span").select(*keys, "ids")
    names = [*keys, "sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for *own, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if own != key:
                    if digest:
                        done.append([*key, digest.hexdigest()])
                    key, digest = own, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done) if done else [[]] * len(names), kinds)], names)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip([*key, digest.hexdigest()], kinds)], names)

    kinds = [pa.int64()] * len(keys) + [pa.string()]
    return lists.mapInArrow(run, ", ".join([*[f"{k} long" for k in keys], "sha256 string"]))
