"""Nearest vectors by cosine, estimated from one-bit codes and then measured.

What separates a unit vector from the nearest of some centres is rotated at random
and kept as the signs of its components with two scalars: its length, and how well
the signs match it.  The inner product with a query follows from the signs within a
known error.  Every vector is estimated for every query, and only those that may
belong to the nearest are compared in full.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.llm.tables import bounded_sample

# Vectors per centre aimed at, most centres, and sampled vectors for each.
PER_CENTRE, MAX_CENTRES, SAMPLE_PER_CENTRE = 5_000, 2_048, 64
# Most vectors and most queries that a task holds.  Small tables are dealt over more
# tasks than that needs, of so many vectors at least.
BLOCK, LEAST_BLOCKS, LEAST_VECTORS = 20_000, 16, 500
# Queries compared at once.
QUERIES = 256
# Width of the error bound in standard deviations.
CONFIDENCE = 3.0


def rotation(size: int) -> np.ndarray:
    """A fixed random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0].astype(np.float32)


def encode(residuals: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths, and the match of the signs with the direction."""
    turned = residuals @ turn
    length = np.linalg.norm(turned, axis=1)
    match = np.abs(turned).sum(axis=1) / np.maximum(length, 1e-12) / math.sqrt(turned.shape[1])
    return np.packbits(turned > 0, axis=1), length, np.maximum(match, 1e-6)


def estimate(codes: np.ndarray, length: np.ndarray, match: np.ndarray, own: np.ndarray, centres: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of coded residuals with queries less their centres, and error bounds.

    ``own`` is the centre of each residual; centres and queries are turned.
    """
    size = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    found = (queries @ signs.T - (centres[own] * signs).sum(axis=1)) * (length / match / math.sqrt(size))
    error = length * np.sqrt(np.maximum(1 - match**2, 0)) / match * (CONFIDENCE / math.sqrt(max(size - 1, 1)))
    apart = (queries**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * queries @ centres.T
    return found, np.sqrt(np.maximum(apart, 0))[:, own] * error


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=-1, keepdims=True)


def fit_centres(sample: np.ndarray, count: int) -> np.ndarray:
    """Centres of ``count`` groups of unit vectors, by a few rounds of k-means."""
    centres = sample[np.random.default_rng(1).permutation(len(sample))[:count]].copy()
    for _ in range(8):
        own = (sample @ centres.T).argmax(axis=1)
        for i in range(len(centres)):
            if (own == i).any():
                centres[i] = sample[own == i].mean(axis=0)
        centres = _unit(centres + 1e-9)
    return centres.astype(np.float32)


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), size)


def _search(k: int, size: int, centres: np.ndarray):
    names = ["query_id", "vec_id", "score"]

    def run(key, vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = [[], [], []]
        if vectors.num_rows and queries.num_rows:
            turn = rotation(size)
            ids, full = vectors["id"].to_numpy(), _matrix(vectors["vector"], size)
            norms, asked = np.sqrt((full * full).sum(axis=1)), _matrix(queries["vector"], size)
            units = (full / norms[:, None]).astype(np.float32)
            own = (units @ centres.T).argmax(axis=1)
            codes = encode(units - centres[own], turn)
            offset = ((units - centres[own]) * centres[own]).sum(axis=1)
            # One more than asked for: a query may meet itself.
            least = min(k + 1, len(ids))
            for first in range(0, queries.num_rows, QUERIES):
                part = asked[first : first + QUERIES]
                unit = _unit(part).astype(np.float32)
                found, error = estimate(*codes, own, centres @ turn, unit @ turn)
                found += offset + (unit @ centres.T)[:, own]
                # The true scores of the best by estimate are what others must reach.
                top = np.argpartition(-found, least - 1, axis=1)[:, :least]
                bound = np.einsum("qns,qs->qn", units[top], unit).min(axis=1)
                may = found + error >= bound[:, None] - 1e-5
                np.put_along_axis(may, top, True, axis=1)
                for i, query in enumerate(queries["id"].slice(first, QUERIES).to_pylist()):
                    at = np.flatnonzero(may[i] & (ids != query))
                    score = (full[at] * part[i]).sum(axis=1) / (norms[at] * np.sqrt((part[i] * part[i]).sum()))
                    best = np.lexsort((ids[at], -score))[:k]
                    out[0] += [query] * len(best)
                    out[1] += ids[at][best].tolist()
                    out[2] += score[best].tolist()
        return pa.table([pa.array(x, t) for x, t in zip(out, (pa.int64(), pa.int64(), pa.float64()))], names)

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest of ``vectors`` by cosine for each of ``queries``.

    Both have an id and a vector; a query does not find the row with its own id.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine in
    double precision, ties in order of id.  Fewer rows come back if there are fewer
    vectors.  Vectors that are NULL, zero, of an unusual length or hold NULL, NaN or
    infinite components take no part, nor do NULL ids.  Of equal vectors only the
    k + 1 smallest ids can be among the nearest, so the others are left out early.
    """
    value = F.col("vector")
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)

    def clean(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id is not null and vector is not null").where(usable)

    vectors, queries = clean(vectors), clean(queries)
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    shape = "query_id long, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, total = sizes["size"], sizes["count"]
    vectors, queries = vectors.where(F.size("vector") == size), queries.where(F.size("vector") == size)
    count = max(1, min(MAX_CENTRES, total // PER_CENTRE))
    sample = bounded_sample(vectors.select("vector"), SAMPLE_PER_CENTRE * count, "vector").toArrow()
    sample = _unit(_matrix(sample["vector"], size)) if sample.num_rows >= count else np.zeros((0, size))
    centres = fit_centres(sample.astype(np.float32), count) if len(sample) else np.zeros((1, size), np.float32)

    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = vectors.withColumn("place", first).where(F.col("place") <= k + 1).drop("place")
    # Every block of vectors meets every block of queries.
    blocks, parts = max(-(-total // BLOCK), min(LEAST_BLOCKS, total // LEAST_VECTORS), 1), max(-(-queries.count() // BLOCK), 1)

    def dealt(rows: DataFrame, own: str, many: int, other: str, others: int) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(F.xxhash64("id", "vector"), F.lit(many)).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("block", "part")

    placed, asked = dealt(distinct, "block", blocks, "part", parts), dealt(queries, "part", parts, "block", blocks)
    found = placed.cogroup(asked).applyInArrow(_search(k, size, centres), shape)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
