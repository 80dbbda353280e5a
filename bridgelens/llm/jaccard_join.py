"""Groups of documents whose word shingles overlap, found by an exact set join.

Two sets with Jaccard similarity t or more differ in at most n * (1/t - 1)
elements, n being the size of the smaller one.  All possible shingle hashes are
cut into segments, more of them than there can be differences, so similar sets
agree in the subsets that fall into some segment.  Documents meet under hashes of
those subsets and only documents that meet are compared, exactly.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgelens.llm.tables import components, frugal, written
from bridgelens.llm.wordhash import mix, shingle_sets

# Ratio between the largest and smallest set size that share one segmentation.
BAND_RATIO = 1.3
# What meeting by chance costs: documents expected in a size band, times the
# price of comparing two documents in rows of the index.
CHANCE_COST = 1e7
# Documents at one meeting place from which on it counts as crowded.
CROWDED = 64

INDEX = [("id", "long"), ("n", "int"), ("set_a", "long"), ("set_b", "long"), ("need", "int"), ("need_any", "int"), ("signatures", "array<long>")]
COMPARED = [("a", "long"), ("b", "long"), ("n_a", "int"), ("n_b", "int"), ("n_more", "int"), ("n_less", "int"), ("more", "array<long>"), ("less", "array<long>")]


def _at_most(k: int, mean: float) -> float:
    """Probability that a Poisson count is at most k."""
    term = total = math.exp(-mean)
    for i in range(1, k + 1):
        term *= mean / i
        total += term
    return total


@lru_cache(None)
def bands() -> list[tuple[int, int]]:
    """Smallest and largest set size of each band."""
    found, low = [], 1
    while low < 2**40:
        high = max(low, int(low * BAND_RATIO))
        found.append((low, high))
        low = high + 1
    return found


@lru_cache(None)
def allocation(band: int, percent: int) -> tuple[int, int, int]:
    """How the sets of a band are indexed: segments, edits, spare.

    With ``edits`` 0 a segment is indexed by its subset alone; with 1 also by the
    subset less any one element, which finds segments that differ by one and so
    needs half as many.  Empty subsets say nothing and are not indexed; ``spare``
    more segments make up for them.  The cheapest choice wins: rows written
    against the chance that a set has more empty segments than are spare.  Bands
    of many segments get some more, so that similar sets must agree in several.
    """
    low, high = bands()[band]
    differences = (100 - percent) * high // percent
    best = None
    for edits in (0, 1):
        least = -(-(differences + 1) // (edits + 1))
        least += least // 16
        for spare in range(0, max(2, least // 2)):
            segments = least + spare
            if segments == 1:
                rare = 0.0
            else:
                mean = low / segments
                rare = max(0.0, 1 - _at_most(spare, segments * _at_most(edits, mean)))
            cost = segments + edits * high + CHANCE_COST * rare * rare
            if best is None or cost < best[0]:
                best = cost, segments, edits, spare
    return best[1:]


@lru_cache(None)
def _segments(band: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the segments of a band end, and a salt for each."""
    n = allocation(band, percent)[0]
    return (np.arange(1, n, dtype=np.float64) * (2.0**64 / n)).astype(np.uint64), mix(np.arange(n, dtype=np.uint64) + np.uint64(band << 32))


def crowd(band: int) -> int:
    """Where sets of a band with too many empty segments meet each other."""
    return int(mix(np.array([band + 1], np.uint64)).view(np.int64)[0])


def signatures(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int, int]:
    """The hashes under which a set (sorted, not empty) meets similar ones.

    Also how many of them any similar set has at least: one that is no smaller,
    and one of any size.
    """
    n, own, needs = len(shingles), [], []
    value = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(value, out=sums[1:])
    sizes = bands()
    band = bisect_left(sizes, n, key=lambda size: size[1])
    while band >= 0 and 100 * sizes[band][1] >= percent * n:
        segments, edits, spare = allocation(band, percent)
        edge, salt = _segments(band, percent)
        cut = np.zeros(segments + 1, np.int64)
        cut[1:-1] = np.searchsorted(shingles, edge)
        cut[-1] = n
        total = np.diff(sums[cut]) + salt
        size = np.diff(cut)
        full = size > 0
        needs.append(segments - (100 - percent) * min(n, sizes[band][1]) // percent // (edits + 1) - spare)
        if segments > 1 and np.count_nonzero(size <= edits) > spare:
            own.append(np.array([crowd(band)]).view(np.uint64))
            needs[-1] = 0
        own.append(mix(total[full]))
        if edits:
            at = np.repeat(np.arange(segments), size)
            less = mix(total[at] - value)
            own.append(np.unique(less if segments == 1 else less[size[at] > 1]))
        band -= 1
    return np.concatenate(own), needs[0], min(needs)


def _index(k: int, percent: int):
    names = [name for name, _ in INDEX]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marks, needs, own = [], [], [], []
            for shingles in shingle_sets(batch.column(1), k):
                sizes.append(len(shingles))
                marks.append((mix(shingles).sum(dtype=np.uint64), mix(~shingles).sum(dtype=np.uint64)))
                found, *need = signatures(shingles, percent) if len(shingles) else (shingles, 0, 0)
                own.append(found)
                needs.append(need)
            marks = np.array(marks, np.uint64).reshape(-1, 2).view(np.int64)
            needs = np.array(needs, np.int32).reshape(-1, 2)
            ends = np.cumsum([0, *map(len, own)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.uint64), *own]).view(np.int64))
            columns = [batch.column(0), pa.array(sizes, pa.int32()), *(pa.array(x.copy()) for x in (marks[:, 0], marks[:, 1], needs[:, 0], needs[:, 1])), lists]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def _compare(k: int):
    names = [name for name, _ in COMPARED]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, other = None, None
        for batch in batches:
            b = batch.column(1).to_pylist()
            new = [i for i in range(len(b)) if b[i] != (b[i - 1] if i else last)]
            others = shingle_sets(batch.column(3).take(pa.array(new, pa.int32())), k)
            new, rows = set(new), []
            for i, own in enumerate(shingle_sets(batch.column(2), k)):
                if i in new:
                    last, other = b[i], next(others)
                more, less = np.setdiff1d(own, other, True), np.setdiff1d(other, own, True)
                near = len(more) + len(less) <= len(own)
                rows.append((len(own), len(other), len(more), len(less), more.view(np.int64) if near else None, less.view(np.int64) if near else None))
            columns = [pa.array(list(x), kind) for x, kind in zip(zip(*rows), [pa.int32()] * 4 + [pa.list_(pa.int64())] * 2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names)

    return run


def compare(pairs: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Compare the whole texts of each pair (a, b) of ids.

    Adds the sizes ``n_a`` and ``n_b``, how many shingles only a (``n_more``) or
    only b has (``n_less``), those shingles unless the texts are far apart, and
    ``linked``.
    """
    first = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.select("a", "b").join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
    found = both.mapInArrow(frugal(_compare(k)), ", ".join(map(" ".join, COMPARED)))
    return found.withColumn("linked", F.expr(f"100L * (n_a - n_more) >= {percent}L * (n_b + n_more)"))


def similar_groups(documents: DataFrame, k: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Words lie between white space, A-Z read as a-z; a document's set holds its
    distinct ``k``-word shingles, or all its words as one if there are fewer.
    Returns one row per input row: the id, ``n_shingles`` and ``component_id``,
    the smallest id that links reach.  NULL texts and texts without words have no
    shingles and stay alone; a row with a NULL id takes the group of its text if
    another row has that text, else NULL.  Repeated rows fall into one group.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    index = written(texts.mapInArrow(frugal(_index(k, percent)), ", ".join(map(" ".join, INDEX))), "shingle_index")
    # Equal sets are one node, named by the smallest id; the rank limit drops
    # copies before the shuffle.
    first = F.row_number().over(Window.partitionBy("set_a", "set_b").orderBy("id"))
    nodes = index.where("id is not null and n > 0").withColumn("place", first).where("place = 1")
    place = Window.partitionBy("signature")
    met = nodes.select(F.struct("id", "n", "need", "need_any").alias("a"), F.explode("signatures").alias("signature"))
    met = written(met.withColumn("here", F.count("*").over(place)).where("here > 1"), "shared_signatures")

    # A group's centre is the document that meets most others.  Each document
    # points at the most central one that it meets often.
    central = met.groupBy(F.col("a.id").alias("id")).agg(F.sum("here").alias("central"))
    ranked = met.withColumn("id", F.col("a.id")).join(central, "id").withColumn("rank", F.struct("central", -F.col("id")))
    ranked = ranked.withColumn("b", F.max(F.struct("rank", "a")).over(place)).where("b.a.id <> a.id")
    # In a crowded place one meeting will do: who stays outside a large group would
    # have to be compared with all of it.
    up = _enough(ranked.select("a", F.col("b.a").alias("b"), "signature", "here"), F.col("here") > CROWDED)
    up = up.join(central.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.max_by("b", F.struct("times", "central", -F.col("b"))).alias("b"))
    near = written(compare(up, texts, k, percent).where("linked or more is not null").select("a", "b"), "near_pairs")
    group = components(near)
    centre = group.join(central, "id").groupBy("root").agg(F.max_by("id", F.struct("central", -F.col("id"))).alias("b"))
    star = group.join(centre, "root").where("id <> b").select(F.col("id").alias("a"), "b")
    star = written(compare(star, texts, k, percent), "compared_with_centre")
    around = star.where("more is not null")
    group = around.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(around.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())

    pairs = _inside(around, percent).unionByName(_across(met, group, place))
    more = written(compare(pairs.distinct(), texts, k, percent).where("linked").select("a", "b"), "linked_pairs")
    root = components(more.unionByName(star.where("linked").select("a", "b")))

    names = nodes.select("set_a", "set_b", "id").join(root, "id", "left").select("set_a", "set_b", F.coalesce("root", "id").alias("component_id"))
    rows = index.select("id", "n", "set_a", "set_b").join(names, ["set_a", "set_b"], "left")
    return rows.select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _inside(star: DataFrame, percent: int) -> DataFrame:
    """Pairs around one centre that can be similar though not both are to it.

    Seen from the centre a document is what it has more and what it has less.  If
    two of them share none of that, they are further apart than either is from
    the centre, so both being similar to it is all there is to know.  Else they
    share something that both have more, or what they have less makes up for it.
    """
    side = star.select("b", F.struct("a", "n_a", "n_more", "n_less", "linked").alias("x"), "more", "less")
    apart = f"(x.n_a + y.n_a) * {100 - percent}L / {100 + percent}"

    def meet(column: str, bound: str) -> DataFrame:
        one = side.select("b", "x", F.explode(column).alias("shingle"))
        two = one.withColumnRenamed("x", "y")
        return one.alias("one").join(two.alias("two"), ["b", "shingle"]).where(f"x.a > y.a and not (x.linked and y.linked) and {bound} <= {apart}").select("x.a", F.col("y.a").alias("b"))

    more = meet("more", "abs(x.n_more + x.n_less - y.n_more - y.n_less)")
    return more.unionByName(meet("less", "x.n_more + y.n_more + abs(x.n_less - y.n_less)"))


def _across(met: DataFrame, group: DataFrame, place: Window) -> DataFrame:
    """Pairs that meet often but do not share a centre.

    A document may leave crowded places if it must meet its like elsewhere too.  A pair
    then need not meet there: ``left`` counts the places that a document left.
    """
    split = met.withColumn("id", F.col("a.id")).withColumn("crowds", F.count(F.when(F.col("here") > CROWDED, 1)).over(Window.partitionBy("id")))
    leaves = F.col("crowds") < F.col("a.need_any")
    split = split.withColumn("a", F.col("a").withField("left", F.when(leaves, F.col("crowds")).otherwise(0))).where((F.col("here") <= CROWDED) | ~leaves)
    split = split.join(group, "id", "left").withColumn("root", F.coalesce("root", "id"))
    split = split.withColumns({"low": F.min("root").over(place), "high": F.max("root").over(place)}).where("low < high")
    side = split.select("signature", "root", "a")
    other = side.select("signature", F.col("root").alias("other"), F.col("a").alias("b"))
    return _enough(side.join(other, "signature").where("root <> other and a.id > b.id"), missed=F.greatest("a.left", "b.left")).select("a", "b")


def keep_one(documents: DataFrame, k: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, less all but one document of each group.

    The smallest id of a group stays.  Rows with a NULL id stay, and rows that
    repeat an id are one document: they stay or go together.
    """
    groups = similar_groups(documents, k, percent, id_col, text_col)
    copies = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return documents.join(copies, id_col, "left_anti").select(documents.columns)


def _enough(pairs: DataFrame, or_at: Column | None = None, missed: Column | None = None) -> DataFrame:
    """Pairs (a, b) that meet as often as similar sets of their sizes must, or at
    a place where ``or_at`` holds.  ``missed`` meetings are not asked for."""
    smaller = F.when(F.col("a.n") < F.col("b.n"), F.col("a.need")).otherwise(F.col("b.need"))
    crowds = F.max(F.col("signature").isin([crowd(i) for i in range(len(bands()))]) | (F.lit(False) if or_at is None else or_at))
    smaller = smaller if missed is None else smaller - missed
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("times"), crowds.alias("crowds"))
    return pairs.where(F.col("crowds") | (F.col("times") >= smaller)).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), "times")
