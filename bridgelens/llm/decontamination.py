"""Documents that repeat benchmark items, word for word or lightly edited.

An item that may differ by e words is cut into e + 1 runs.  Each edit changes one run
at most, so every copy within the limit still holds one of them word for word.  Where
a document has such a run, the edit distance to the item is measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.llm.tables import frugal, keep_texts
from bridgelens.llm.wordhash import mix, text_slices, word_hashes

# Words of a run that are compared at most.
RUN = 8
# Benchmark items held by a task at once; a larger benchmark takes several passes.
BLOCK_ITEMS = 20_000
FILTER_BITS = 22

_rng = np.random.default_rng(77)
_ODD = _rng.integers(1, 2**63, RUN, dtype=np.uint64) | np.uint64(1)


def run_hashes(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each length up to RUN with the hashes of all runs of so many words."""
    total = np.zeros(len(words), np.uint64)
    for length in range(1, min(RUN, len(words)) + 1):
        total = total[: len(words) - length + 1] + words[length - 1 :] * _ODD[length - 1]
        yield length, mix(total + np.uint64(length))


def item_index(texts: list[str | None], max_edits: float) -> dict:
    """Hashes of the runs that every item is cut into, sorted."""
    column, words = pa.array(texts, pa.string()), []
    for _, data, offsets in text_slices(column):
        found, _, rows = word_hashes(data, offsets, letters_only=True)
        words += [found[a:b] for a, b in zip(rows[:-1], rows[1:])]
    runs, lengths = [], set()
    for item, own in enumerate(words):
        if not len(own):
            continue
        parts = min(int(len(own) * max_edits) + 1, len(own))
        cuts = [len(own) * i // parts for i in range(parts + 1)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            *_, (length, found) = run_hashes(own[start : min(end, start + RUN)])
            lengths.add(length)
            runs.append((int(found[0]), item, start))
    runs.sort()
    hashes = np.array([r[0] for r in runs], np.uint64)
    quick = np.zeros(1 << FILTER_BITS, bool)
    quick[hashes >> np.uint64(64 - FILTER_BITS)] = True
    return {"words": words, "hashes": hashes, "items": [r[1] for r in runs], "shifts": [r[2] for r in runs], "lengths": lengths, "quick": quick}


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between ``item`` and any part of ``text``, and its end."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = i
        np.minimum(row[:-1] + (text != word), row[1:] + 1, out=new[1:])
        row = np.minimum.accumulate(new - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


def _search(words: np.ndarray, rows: np.ndarray, index: dict, max_edits: float) -> dict[tuple[int, int], tuple[int, int]]:
    """Best edits and first word of every (row, item) found in a slice."""
    tried, best = set(), {}
    for length, found in run_hashes(words):
        if length not in index["lengths"]:
            continue
        places = np.flatnonzero(index["quick"][found >> np.uint64(64 - FILTER_BITS)])
        lows, highs = (np.searchsorted(index["hashes"], found[places], side) for side in ("left", "right"))
        known = highs > lows
        own_rows = np.searchsorted(rows, places[known], "right") - 1
        for at, low, high, row in zip(places[known].tolist(), lows[known].tolist(), highs[known].tolist(), own_rows.tolist()):
            for k in range(low, high):
                item, start = index["items"][k], at - index["shifts"][k]
                # The first exact copy in a text is met before all later ones.
                if (row, item, start) in tried or best.get((row, item), (1,))[0] == 0:
                    continue
                tried.add((row, item, start))
                own = index["words"][item]
                most = int(len(own) * max_edits)
                a, b = max(int(rows[row]), start - most), min(int(rows[row + 1]), start + len(own) + most)
                if start >= rows[row] and np.array_equal(words[start : min(b, start + len(own))], own):
                    edits, first = 0, start
                elif np.isin(own, words[a:b]).sum() < len(own) - most:
                    continue  # each word that is nowhere near costs an edit
                else:
                    edits, end = edit_distance(own, words[a:b])
                    first = max(a, a + end - len(own))
                if edits <= most:
                    best[row, item] = min(best.get((row, item), (edits, first)), (edits, first))
    return {(row, item): (edits, first - int(rows[row])) for (row, item), (edits, first) in best.items()}


def _blocks(benchmark: DataFrame, max_edits: float, item_col: str, text_col: str) -> Iterator[tuple[list[int], Broadcast]]:
    """Ids and shared index of the benchmark's items, some at a time."""
    context = benchmark.sparkSession.sparkContext
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text")).where("text is not null")
    blocks = -(-items.count() // BLOCK_ITEMS) or 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        yield [r.item for r in rows], context.broadcast(item_index([r.text for r in rows], max_edits))


def _found(texts: pa.Array, index: dict, max_edits: float) -> Iterator[tuple[int, int, int, int]]:
    """Row, item, edits and first word of what a column of texts repeats."""
    for first, data, offsets in text_slices(texts):
        words, _, rows = word_hashes(data, offsets, letters_only=True)
        for (row, item), found in sorted(_search(words, rows, index, max_edits).items()):
            yield first + row, item, *found


def find_leaks(documents: DataFrame, benchmark: DataFrame, max_edits: float = 0.15, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items that documents contain with few word edits.

    Words are runs of letters and digits, compared without case, and single characters
    in scripts without spaces.  Returns for each document and item found: both ids,
    ``edits`` (words changed, added or missing, at most ``max_edits`` of the item's)
    and ``first_word``, where the best match begins.  Items of few words are found
    as well, of fewer than 1 / max_edits only as exact copies.  NULL and empty texts
    match nothing; repeated rows are reported each.
    """
    texts, parts = documents.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")), []
    for ids, index in _blocks(benchmark, max_edits, item_col, item_text_col):

        def run(batches: Iterator[pa.RecordBatch], ids=ids, index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = [(batch.column(0)[row].as_py(), ids[item], *found) for row, item, *found in _found(batch.column(1), index.value, max_edits)]
                yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.int64()) for x in (zip(*out) if out else [[]] * 4)], ["doc", "item", "edits", "first_word"])

        parts.append(texts.mapInArrow(frugal(run), "doc long, item long, edits long, first_word long"))
    found = reduce(DataFrame.unionByName, parts)
    return found.select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "edits", "first_word")


def without_leaks(documents: DataFrame, benchmark: DataFrame, max_edits: float = 0.15, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, that repeat no benchmark item."""
    for _, index in _blocks(benchmark, max_edits, item_col, item_text_col):

        def clean(texts: pa.Array, index=index) -> np.ndarray:
            keep = np.ones(len(texts), bool)
            keep[[row for row, *_ in _found(texts, index.value, max_edits)]] = False
            return keep

        documents = keep_texts(documents, clean, text_col)
    return documents
