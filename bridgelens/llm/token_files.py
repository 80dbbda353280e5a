"""Token-id files: whole documents in id order, packed by an adaptive range coder.

A file's rows are pages of whole documents.  A page's ids are cut into blocks that
are coded each on their own and carry a checksum.  Within a block three models
predict the next id: the id last seen after the same two ids, the one last seen
after the same id, and how often each id comes in the page, which the page tells.
The first two get a share of the range as large as they were right of late, the
third gets the rest.  All blocks of a page advance together, one id at a time, as
the lanes of numpy arrays.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bridgelens.llm.bpe import Memory, slices
from bridgelens.llm.tables import frugal

# Most ids in a block, and blocks coded together.
BLOCK, LANES = 4096, 1024
# The third model's shares of the range are counted in 2**SHARES parts.
SHARES = 20
BITS = np.uint64(24)
# What tells apart runs that are encoded in one text, and how many are.
MARK, JOINED = "\0", 1000
_WORD, _LOW, _FIVE = np.uint64(32), np.uint64(2**32 - 1), np.uint64(5)
_SLOTS_1, _SLOTS_2 = 1024, 2048

PAGE = "part int, page int, doc_ids array<long>, sizes array<int>, blocks array<binary>, checks array<long>, vocabulary int"


def count_shares(ids: np.ndarray, vocabulary: int) -> np.ndarray:
    """Each id's share of 2**SHARES parts; only ids that do not occur have none."""
    counts = np.bincount(ids, minlength=vocabulary)
    shares = (counts > 0) + counts * ((1 << SHARES) - np.count_nonzero(counts)) // len(ids)
    shares[np.argmax(counts)] += (1 << SHARES) - shares.sum()
    return shares


class _Models:
    """What coder and decoder both know before each id of every lane.

    Ids are told by their places among those that the page uses.
    """

    def __init__(self, lanes: int, shares: np.ndarray):
        self.starts = np.append(0, np.cumsum(shares, dtype=np.int64))
        self.lane_1, self.lane_2 = np.arange(lanes) * _SLOTS_1, np.arange(lanes) * _SLOTS_2
        self.after_1 = np.full(lanes * _SLOTS_1, -1, np.int32)
        self.after_2 = np.full(lanes * _SLOTS_2, -1, np.int32)
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.right_1, self.right_2 = np.full(lanes, 4096), np.full(lanes, 4096)

    def predict(self) -> None:
        key = self.last * 40503
        self.slot_1 = (key >> 4 & _SLOTS_1 - 1) + self.lane_1
        self.slot_2 = (key + self.before * 60493 >> 3 & _SLOTS_2 - 1) + self.lane_2
        self.guess_1, self.guess_2 = self.after_1.take(self.slot_1), self.after_2.take(self.slot_2)
        self.share_2 = ((self.right_2 << 7) + 256) * (self.guess_2 >= 0)
        self.share_1 = ((self.right_1 << 6) + 256) * (self.guess_1 >= 0)
        self.taken = self.share_1 + self.share_2
        self.rest = (1 << int(BITS)) - self.taken

    def span(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the ids' parts of the range."""
        low = self.starts.take(ids) * self.rest >> SHARES
        width = (self.starts.take(ids + 1) * self.rest >> SHARES) - low
        return self._guessed(ids == self.guess_2, ids == self.guess_1, low, width)

    def _guessed(self, first: np.ndarray, second: np.ndarray, low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low += self.taken
        for found, start, share in ((second, self.share_2, self.share_1), (first, 0, self.share_2)):
            np.copyto(low, start, where=found)
            np.copyto(width, share, where=found)
        return low, width

    def find(self, value: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids whose parts of the range hold the values, and these parts' start and width.

        ``owners`` has the id of each of the third model's parts.
        """
        first, second = value < self.share_2, value < self.taken
        inside = np.maximum(value - self.taken, 0)
        # Below 2**44, so that the quotient of floats is cut to the right integer.
        ids = owners.take(((((inside + 1) << SHARES) - 1) / self.rest).astype(np.int64))
        low = self.starts.take(ids) * self.rest >> SHARES
        width = (self.starts.take(ids + 1) * self.rest >> SHARES) - low
        np.copyto(ids, self.guess_1, where=second)
        np.copyto(ids, self.guess_2, where=first)
        return ids, *self._guessed(first, second, low, width)

    def learn(self, ids: np.ndarray) -> None:
        self.right_2 += (((ids == self.guess_2) << 16) - self.right_2) >> 5
        self.right_1 += (((ids == self.guess_1) << 16) - self.right_1) >> 5
        self.after_1[self.slot_1] = self.after_2[self.slot_2] = ids
        self.before, self.last = self.last, ids.astype(np.int64)


def _narrow(low, width, start, part):
    """Narrow each lane's range; lanes that ``move`` are done with a word."""
    width = width >> BITS
    low, width = low + width * start.view(np.uint64), width * part.view(np.uint64)
    settled = (low ^ (low + width)) <= _LOW
    move = settled | (width <= _LOW)
    np.copyto(width, (~low + np.uint64(1)) & _LOW, where=move & ~settled)
    return low, width, move


def pack(ids: np.ndarray, shares: np.ndarray) -> list[bytes]:
    """Code the rows of a (lanes, length) array of places of ids."""
    lanes, length = ids.shape
    models, out = _Models(lanes, shares), np.zeros((lanes, length + 3), np.uint32)
    flat, at = out.reshape(-1), np.arange(lanes) * (length + 3)
    first, low, width = at.copy(), np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    for own in np.ascontiguousarray(ids.T):
        models.predict()
        low, width, move = _narrow(low, width, *models.span(own))
        flat[at] = low >> _WORD
        at += move
        by = move.astype(np.uint64) << _FIVE
        low, width = low << by, width << by
        models.learn(own)
    flat[at], flat[at + 1] = low >> _WORD, low & _LOW
    return [row[: n + 2].astype("<u4").tobytes() for row, n in zip(out, (at - first).tolist())]


def unpack(blocks: list[bytes], length: int, shares: np.ndarray) -> np.ndarray:
    """The (lanes, length) array that ``pack`` coded."""
    lanes = len(blocks)
    sizes = np.array([len(b) // 4 for b in blocks])
    words = np.append(np.frombuffer(b"".join(blocks), "<u4"), np.zeros(2, np.uint32))
    at = np.cumsum(sizes) - sizes
    code, at = words[at].astype(np.uint64) << _WORD | words[at + 1], at + 2
    models, ids = _Models(lanes, shares), np.zeros((length, lanes), np.int32)
    owners = np.repeat(np.arange(len(shares), dtype=np.int32), shares)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    for i in range(length):
        models.predict()
        value = np.minimum((code - low) // (width >> BITS), np.uint64((1 << int(BITS)) - 1)).astype(np.int64)
        found, start, part = models.find(value, owners)
        ids[i] = found
        low, width, move = _narrow(low, width, start, part)
        by = move.astype(np.uint64) << _FIVE
        code = code << by | words.take(at, mode="clip") * move
        at += move
        low, width = low << by, width << by
        models.learn(found)
    return ids.T


def block_size(total: int) -> int:
    """Ids in a page's blocks: small pages have shorter ones, so as to fill lanes."""
    return min(BLOCK, max(BLOCK // 8, total // (LANES // 4)))


def pack_page(ids: np.ndarray, vocabulary: int) -> tuple[list[bytes], list[int]]:
    """Blocks and checksums of one run of ids; the last block tells the ids' shares."""
    if not len(ids):
        return [], []
    blocks, checks, size = [], [], block_size(len(ids))
    shares = count_shares(ids, vocabulary)
    used = np.flatnonzero(shares)
    places = np.zeros(vocabulary, np.int32)
    places[used] = np.arange(len(used))
    for first in range(0, len(ids), size * LANES):
        part = ids[first : first + size * LANES]
        lanes = -(-len(part) // size)
        length = min(size, len(part))
        # The last block is filled up with a used id; the page's sizes tell its end.
        full = np.full(lanes * length, used[0], np.int32)
        full[: len(part)] = part
        full = full.reshape(lanes, length)
        blocks += pack(places[full], shares[used])
        checks += [zlib.crc32(row.astype("<u4").tobytes()) for row in full]
    told = zlib.compress(shares.astype("<u4").tobytes())
    return [*blocks, told], [*checks, zlib.crc32(told)]


def unpack_page(blocks: list[bytes], checks: list[int], total: int, vocabulary: int) -> np.ndarray:
    """The run of ids; raises ValueError if a block does not match its checksum."""
    if not total:
        return np.zeros(0, np.int32)
    *blocks, told = blocks
    if zlib.crc32(told) != checks[-1]:
        raise ValueError("the last block of a page is damaged")
    shares = np.frombuffer(zlib.decompress(told), "<u4", vocabulary).astype(np.int64)
    used, parts, size = np.flatnonzero(shares).astype(np.int32), [], block_size(total)
    for first in range(0, len(blocks), LANES):
        left = total - first * size
        rows = used[unpack(blocks[first : first + LANES], min(size, left), shares[used])]
        for i, row in enumerate(rows):
            if zlib.crc32(row.astype("<u4").tobytes()) != checks[first + i]:
                raise ValueError(f"block {first + i} of a page is damaged")
        parts.append(rows.ravel()[:left])
    return np.concatenate(parts)


@lru_cache(1)
def _library_memory(rules: str) -> tuple[Memory, int]:
    """The tokenizers library behind a memory, kept from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(rules)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def ids(texts: list[str]) -> list[list[int]]:
        return [x.ids for first in range(0, len(texts), 10_000) for x in tokenizer.encode_batch_fast(texts[first : first + 10_000], add_special_tokens=False)]

    mark = tokenizer.encode(MARK, add_special_tokens=False).ids

    def encode(runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Many runs in one text, each with a mark behind it, take half the time.
        joined = [f" {MARK} ".join([*runs[first : first + JOINED], ""]) for first in range(0, len(runs), JOINED)]
        found = np.fromiter(chain.from_iterable(ids(joined)), np.int32)
        ends = np.flatnonzero(found == mark[0]) if len(mark) == 1 else []
        if len(ends) == len(runs):
            return np.delete(found, ends), np.diff(ends, prepend=-1) - 1
        # A run holds the mark, or the tokenizer has no token of its own for it.
        found = ids(runs)
        return np.fromiter(chain.from_iterable(found), np.int32), np.array([len(x) for x in found], np.int64)

    return Memory(encode), tokenizer.get_vocab_size(with_added_tokens=True)


def write_token_files(documents: DataFrame, path: str, rules_path: str | None = None, end_id: int = 1, partitions: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write their ids, in ascending order of document id.

    The tokenizer must not join words over white space, nor letters and a comma or full
    stop that ends the word.  ``end_id`` follows each document.  NULL and empty texts hold only that; NULL ids come first; rows that
    repeat an id lie next to each other, ordered by text.
    """
    with open(rules_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        rules = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory, vocabulary = _library_memory(rules.value)
        docs, sizes, ids, held, page, part = [], [], [], 0, 0, 0

        def rows():
            blocks, checks = pack_page(np.concatenate(ids), vocabulary)
            return pa.RecordBatch.from_pylist([{"part": part, "page": page, "doc_ids": docs, "sizes": sizes, "blocks": blocks, "checks": checks, "vocabulary": vocabulary}], schema=schema)

        schema = pa.schema([("part", pa.int32()), ("page", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("blocks", pa.list_(pa.binary())), ("checks", pa.list_(pa.int64())), ("vocabulary", pa.int32())])
        for batch in batches:
            first, part = 0, batch.column(2)[0].as_py() if batch.num_rows else part
            for texts in slices(batch.column(1)):
                found, own = memory.texts(texts)
                for doc, tokens in zip(batch.column(0).slice(first, len(texts)).to_pylist(), np.split(found, np.cumsum(own)[:-1])):
                    if held and held + len(tokens) >= BLOCK * LANES:
                        yield rows()
                        docs, sizes, ids, held, page = [], [], [], 0, page + 1
                    docs.append(doc)
                    sizes.append(len(tokens) + 1)
                    ids += [tokens, np.array([end_id], np.int32)]
                    held += len(tokens) + 1
                first += len(texts)
        if docs:
            yield rows()

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = texts.repartitionByRange(*([partitions] if partitions else []), "id").sortWithinPartitions("id", "text")
    texts.withColumn("part", F.spark_partition_id()).mapInArrow(frugal(run), PAGE).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Documents of the files at ``path``: id, ``start`` and ``token_ids``.

    ``start`` counts the ids of all documents before it.
    """
    pages = spark.read.parquet(path)
    # Pages are few: one for about four million ids.  Parts are fewer still.
    held = pages.select("part", "page", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("held"))
    parts = held.groupBy("part").agg(F.sum("held").alias("held"))
    parts = parts.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before"))
    starts = held.withColumn("start", F.sum("held").over(Window.partitionBy("part").orderBy("page")) - F.col("held"))
    starts = starts.join(parts, "part").select("part", "page", (F.col("start") + F.col("before")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ends = np.cumsum([0, *row["sizes"]])
                ids = unpack_page(row["blocks"], row["checks"], int(ends[-1]), row["vocabulary"])
                tokens = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids.astype(np.int32)))
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * len(tokens), pa.int32()), pa.array([row["page"]] * len(tokens), pa.int32()), pa.array(ends[:-1]), tokens]
                yield pa.RecordBatch.from_arrays(columns, ["id", "part", "page", "inside", "token_ids"])

    found = pages.mapInArrow(frugal(run), "id long, part int, page int, inside long, token_ids array<int>")
    return found.join(F.broadcast(starts), ["part", "page"]).select(F.col("id").alias(id_col), (F.col("start") + F.col("inside")).alias("start"), "token_ids")


def checksums(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: id, ``start``, ``n_tokens`` and the CRC-32 of its ids.

    The ids count as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ids, ends = lists.flatten().to_numpy().astype("<u4"), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            marks = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.diff(ends).astype(np.int64)), pa.array(marks, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"])

    rows = found.select(F.col(id_col).alias("id"), "start", "token_ids")
    return rows.mapInArrow(frugal(run), "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col)
