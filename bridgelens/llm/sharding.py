"""Shards under a byte limit by extendible hashing.

A directory maps prefixes of a hash's bits to shards.  A prefix whose rows exceed
the limit is split on its next bit, and only such a prefix; rows are written once,
when the directory is final.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.llm.tables import written

# Bits by which full prefixes are measured at once.
STEP = 8
HASH_BITS = 60


def _prefix(depth: int):
    return F.shiftright("hash", HASH_BITS - depth)


def directory(sized: DataFrame, max_bytes: int) -> DataFrame:
    """Shards of rows with ``hash`` and ``bytes``: prefix, depth, rows, bytes.

    Each pass sums the bytes of the longer prefixes below those still too large,
    then finds for each row the shortest prefix that fits.  A single hash above the
    limit stays one shard.
    """
    shards, depth, large = [], 0, None
    while True:
        last = min(depth + STEP, HASH_BITS)
        rows = sized if large is None else sized.withColumn("above", _prefix(depth)).join(large, "above", "left_semi")
        cells = rows.groupBy(_prefix(last).alias("cell")).agg(F.count("*").alias("rows"), F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        cells = written(cells, "shard_cells")
        depths = cells.select("*", F.explode(F.sequence(F.lit(depth + (depth > 0)), F.lit(last))).alias("depth"))
        sums = depths.groupBy("depth", F.expr(f"shiftright(cell, {last} - depth)").alias("prefix"))
        sums = sums.agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
        sums = written(sums.withColumn("fits", (F.col("bytes") <= max_bytes) | (F.col("low") == F.col("high"))), "shard_prefixes")
        parents = sums.where("not fits").select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        own = sums.where("fits").withColumn("parent", F.shiftright("prefix", 1))
        top = own.where(F.col("depth") == depth + (depth > 0))
        own = top.unionByName(own.where(F.col("depth") > depth + (depth > 0)).join(parents, ["depth", "parent"], "left_semi").select(top.columns))
        shards.append(own.select("prefix", "depth", "rows", "bytes"))
        large = sums.where((F.col("depth") == last) & ~F.col("fits")).select(F.col("prefix").alias("above"))
        if last == HASH_BITS or large.isEmpty():
            return reduce(DataFrame.unionByName, shards)
        depth = last


def assign(documents: DataFrame, max_bytes: int, key_cols: list[str], size_col: str = "text") -> DataFrame:
    """Give every row a shard of at most ``max_bytes`` of ``size_col`` in UTF-8.

    Adds ``shard`` (the bits of its hash prefix; empty if one shard holds all) and
    ``shard_bytes`` to the key columns and the row's ``bytes``.  NULL texts count as
    no bytes, NULL keys hash like any value.  Rows that share all keys and the text
    cannot be told apart and stay together, also above the limit.
    """
    bytes_ = F.coalesce(F.octet_length(size_col), F.lit(0)).cast("long")
    hash_ = F.shiftrightunsigned(F.xxhash64(*key_cols, size_col), 64 - HASH_BITS)
    sized = written(documents.select(*key_cols, hash_.alias("hash"), bytes_.alias("bytes")), "row_sizes")
    shards = written(directory(sized.select("hash", "bytes"), max_bytes), "shards")
    depths = [r.depth for r in shards.select("depth").distinct().collect()]  # at most 61
    # A row's shard is the one prefix of its hash that is in the directory.
    prefixes = F.array(*[F.struct(F.lit(d).alias("depth"), _prefix(d).alias("prefix")) for d in sorted(depths)])
    rows = sized.select("*", F.explode(prefixes).alias("at")).select("*", "at.depth", "at.prefix").drop("at") if depths else sized.selectExpr("*", "0 depth", "0L prefix")
    found = rows.join(shards.withColumnRenamed("bytes", "shard_bytes").drop("rows"), ["depth", "prefix"])
    name = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
    return found.select(*key_cols, "bytes", name.alias("shard"), "shard_bytes")
