"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, the
text is cut into groups, and all tokens of a group are linked.  The cuts of many
documents are found in lockstep: one vector holds a place in each document's tokens of
either kind, and every step moves all of them past the token that ends first.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bridgelens.llm.bpe import _byte_letters
from bridgelens.llm.tables import written
from bridgelens.operators.joins import sized_broadcast

# How byte-level rules split a text before merging: contractions, words, numbers, marks, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of text aligned at once, and tokens that one place in the vector passes.
SLICE_CHARS, LANE = 1_500_000, 512
# Links of a group beyond which its repeated ids are counted before they are paired.
WIDE = 256
# Linked id pairs sent to every task; more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000


class ByteRules:
    """A byte-level tokenizer file: ids of a text, and the bytes of each id."""

    def __init__(self, rules: str):
        self.rules = rules
        letters = {letter: byte for byte, letter in enumerate(_byte_letters())}
        parsed = json.loads(rules)
        special = {t["content"] for t in parsed["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in parsed["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("rules", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.one(f" {text}") for text in texts]

    def one(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text)
        except ValueError:  # the fast library gives up on very long white space
            plain = Tokenizer.from_str(self.rules)
            plain.encode_special_tokens = True
            return np.array(plain.encode(text, add_special_tokens=False).ids, np.uint32)


class Pieces:
    """A sentence-piece model: ids of a text, and the bytes of each id."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, map(self.model.id_to_piece, ids))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.model.encode(texts, num_threads=1)]


def common_ends(a: np.ndarray, b: np.ndarray, a_rows: np.ndarray, b_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each kind that end where one of the other kind does.

    ``a`` and ``b`` hold the end of every token, counted through all documents, and
    ``a_rows`` and ``b_rows`` the first token of each document and the end of the last.
    Long documents take several places in the vector, so that it stays well filled.
    """
    a_cut, b_cut = np.zeros(len(a), bool), np.zeros(len(b), bool)
    lanes = -(-np.diff(a_rows) // LANE)
    nth = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    i = np.repeat(a_rows[:-1], lanes) + nth * LANE
    i_end = np.minimum(i + LANE, np.repeat(a_rows[1:], lanes))
    # A place starts after the last byte of the place before it.
    before = np.where(i > 0, a[i - 1], 0)
    j, j_end = np.searchsorted(b, before, "right"), np.searchsorted(b, a[i_end - 1], "right")
    while True:
        open_ = (i < i_end) & (j < j_end)
        if not open_.all():
            i, j, i_end, j_end = i[open_], j[open_], i_end[open_], j_end[open_]
        if not len(i):
            return a_cut, b_cut
        x, y = a[i], b[j]
        cut = x == y
        a_cut[i[cut]] = b_cut[j[cut]] = True
        i += x <= y
        j += y <= x


def within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... up to each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def linked_ids(a_ids, b_ids, a_group, b_group, row_of_group) -> tuple[np.ndarray, ...]:
    """Row, id of each kind, and times linked, for every pair of ids linked in a row."""
    groups = len(row_of_group)
    a_size, b_size = np.bincount(a_group, minlength=groups), np.bincount(b_group, minlength=groups)
    a_first, b_first = np.cumsum(a_size) - a_size, np.cumsum(b_size) - b_size
    wide = a_size * b_size > WIDE
    partners = np.where(wide, 0, b_size)[a_group]
    rows = np.repeat(row_of_group[a_group], partners)
    left = np.repeat(a_ids, partners)
    right = b_ids[np.repeat(b_first[a_group], partners) + within(partners)]
    key, times = np.unique(rows << 40 | left << 20 | right, return_counts=True)
    if wide.any():
        keys, counts = [key], [times]
        for g in np.flatnonzero(wide):
            own, n = np.unique(a_ids[a_first[g] : a_first[g] + a_size[g]], return_counts=True)
            other, m = np.unique(b_ids[b_first[g] : b_first[g] + b_size[g]], return_counts=True)
            keys.append((row_of_group[g] << 40 | own[:, None] << 20 | other).ravel())
            counts.append(np.outer(n, m).ravel())
        key, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(key), np.int64)
        np.add.at(total, place, np.concatenate(counts))
        times = total
    return key >> 40, key >> 20 & 0xFFFFF, key & 0xFFFFF, times


class Aligner:
    """Aligns lists of texts for a task."""

    def __init__(self, first: ByteRules, second: Pieces):
        self.kinds = first, second
        sizes = [len(k.bytes) for k in self.kinds]
        if max(sizes) > 1 << 20:
            raise ValueError("a vocabulary has more than 2^20 ids")
        self.lengths = [np.array([len(t) for t in k.bytes], np.int64) for k in self.kinds]
        # Ids as text with each mark that can follow them in a list of groups.
        marks = [[f"{i}{m}" for i in range(sizes[0]) for m in ",|"], [f"{i}{m}" for i in range(sizes[1]) for m in (",", ";", "")]]
        self.second = len(marks[0])
        self.names = np.array(marks[0] + marks[1], "S")
        self.widths = np.char.str_len(self.names)

    def tokens(self, texts: list[str | None]) -> list[list[np.ndarray]]:
        """Ids of either kind for each text; none where their bytes are not the text's."""
        found = [k.encode([t or "" for t in texts]) for k in self.kinds]
        for row, text in enumerate(texts):
            whole = f" {text}".encode() if text else None
            if not text or any(b"".join(map(k.bytes.__getitem__, ids[row].tolist())) != whole for k, ids in zip(self.kinds, found)):
                found[0][row] = found[1][row] = np.zeros(0, np.uint32)
        return found

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """Per text: tokens of each kind, groups, links, groups as text, linked id pairs."""
        n, found = len(texts), self.tokens(texts)
        sizes = [np.array([len(ids) for ids in kind], np.int64) for kind in found]
        a_rows, b_rows = (np.append(0, np.cumsum(s)) for s in sizes)
        a, b = (np.concatenate(kind).astype(np.int64) for kind in found)
        a_cut, b_cut = common_ends(np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b]), a_rows, b_rows)
        a_group, b_group = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
        row_of_group = np.repeat(np.arange(n), sizes[0])[a_cut]
        groups = np.bincount(row_of_group, minlength=n)
        a_size, b_size = (np.bincount(g, minlength=len(row_of_group)) for g in (a_group, b_group))
        links = np.bincount(row_of_group, a_size.astype(float) * b_size, minlength=n).astype(np.int64)

        # Tokens in the order of the text form: a group's first kind, then its second.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + (np.cumsum(b_size) - b_size)[a_group]] = a * 2 + a_cut
        last = np.zeros(len(b), np.int64)
        last[b_rows[1:][sizes[1] > 0] - 1] = 1
        order[np.arange(len(b)) + np.cumsum(a_size)[b_group]] = self.second + b * 3 + b_cut + last
        data = self.names[order].tobytes().translate(None, b"\0")
        ends = np.append(0, np.cumsum(self.widths[order]))[a_rows + b_rows]
        text = pa.LargeStringArray.from_buffers(n, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())

        rows, left, right, times = linked_ids(a, b, a_group, b_group, row_of_group)
        pairs = pa.StructArray.from_arrays([pa.array(left.astype(np.int32)), pa.array(right.astype(np.int32)), pa.array(times)], ["a", "b", "times"])
        return [*map(pa.array, (*sizes, groups, links)), text, pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)), pairs)]


def align(documents: DataFrame, rules_path: str | None = None, model_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens that two tokenizers make of every whole text.

    ``rules_path`` names a byte-level tokenizer file, by default byte_bpe_50k.json in
    TOKENIZER_DIR, which reads a space before the text; ``model_path`` a sentence-piece
    model that adds that space itself, by default piece_bpe_32k.model there.  The driver
    reads both once.  Returns the id, ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links``, ``groups`` as text (``a1,a2|b1;a3|b2,b3``) and ``links``, the distinct
    linked id pairs with how often each is linked.  NULL and empty texts have no tokens,
    nor do texts that a tokenizer changes, such as those with a U+2581.  Repeated rows
    are aligned each.  Memory grows with the longest text alone.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(rules_path or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        rules = file.read()
    with open(model_path or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast((rules, file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteRules(shared.value[0]), Pieces(shared.value[1]))
        for batch in batches:
            ids, texts = batch.columns
            texts = texts.to_pylist()
            ends, first = np.cumsum([len(t or "") for t in texts]), 0
            while first < len(texts):
                last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + SLICE_CHARS)))
                part = aligner.align(texts[first:last])
                yield pa.RecordBatch.from_arrays([ids.slice(first, last - first), *part], ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])
                first = last

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a: int, b: int, times: long>>"
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many texts each pair of ids is linked, and whether no other partner of
    ``a`` is linked with it in more (``best``, for all partners that tie)."""
    counts = written(aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("texts")), "pair_counts")
    most = counts.groupBy("a").agg(F.max("texts").alias("most"))
    return counts.join(most, "a").select("a", "b", "texts", (F.col("texts") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame, most_broadcast: int = BROADCAST_PAIRS) -> DataFrame:
    """Tell how usual the links of each text are among all texts.

    ``aligned`` comes from ``align``; drop the columns that are not needed, as it is
    written here.  In place of ``links`` the rows get ``n_best``, how many links join an
    id of the first kind to a partner it has most often, and ``count_sum``, the number
    of texts that hold a link's pair, summed over the links.  Rows without links have
    zeros.
    """
    rows = written(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned_rows")
    counts = sized_broadcast(written(pair_counts(rows), "rated_pairs"), most_broadcast)
    links = rows.select("_row", F.inline("links")).join(counts, ["a", "b"])
    sums = links.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("texts")).alias("count_sum"))
    kept = [F.col(c) for c in aligned.columns if c != "links"]
    return rows.drop("links").join(sums, "_row", "left").select(*kept, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")])
