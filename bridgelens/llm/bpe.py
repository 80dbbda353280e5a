"""Byte-pair encoding of whole texts, and decoding, by an index of pair places.

Texts repeat their words, so a task encodes each distinct run between white space
once.  All new words are laid out in one array of symbols; an index maps each pair
of neighbours, by its rank among the merge rules, to all its places.  Ranks are
applied in ascending order, each to all its places at once, and the new pairs
around them join the lists of their ranks.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.llm.tables import frugal

# Characters of text encoded at once, and distinct runs remembered by a task.
SLICE_CHARS = 1_500_000
REMEMBERED = 300_000


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    own = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    rest = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


class PairEncoder:
    """Encodes runs without white space by the rules in a tokenizer file's text.

    The file must describe lower-casing byte-level BPE with an end-of-word suffix
    and without a decoder, whose rules each make a token no earlier rule uses.
    """

    def __init__(self, rules: str):
        rules = json.loads(rules)
        model, split = rules["model"], rules["pre_tokenizer"]["pretokenizers"][0]
        self.suffix, self.vocabulary = model["end_of_word_suffix"], model["vocab"]
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.words = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.size = max(self.vocabulary.values()) + 1
        keys = np.array([self.vocabulary[a] * self.size + self.vocabulary[b] for a, b in pairs], np.int64)
        self.made = np.array([self.vocabulary[a + b] for a, b in pairs], np.int32)
        self.rank_of_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of_key]
        self.pair = keys
        letters = _byte_letters()
        self.inner = np.array([self.vocabulary[x] for x in letters], np.int32)
        self.last = np.array([self.vocabulary[x + self.suffix] for x in letters], np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; -1 where no rule joins them."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_of_key[at], -1)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after the other, and how many each has."""
        sizes = np.array([len(w) for w in words], np.int64)
        ends = np.cumsum(sizes)
        raw = np.frombuffer(b"".join(words), np.uint8)
        n = len(raw)
        symbol = np.append(self.inner[raw], np.int32(-1))
        symbol[ends - 1] = self.last[raw[ends - 1]]
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = n  # place n is no symbol: it ends every word
        before[ends - sizes] = n
        alive = np.ones(n + 1, bool)
        alive[n] = False

        ranks = self.ranks(symbol[:-1], symbol[after[:-1]])
        ranks[after[:-1] == n] = -1
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks[order], 0) :]
        own, starts = np.unique(ranks[order], return_index=True)
        first = dict(zip(own.tolist(), np.split(order, starts[1:]))) if len(own) else {}
        more, active = defaultdict(list), own.tolist()
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            while active and active[0] == rank:
                heapq.heappop(active)
            at = first.pop(rank, np.zeros(0, np.int64))
            if rank in more:
                at = np.unique(np.concatenate([at, np.array(more.pop(rank), np.int64)]))
            left, right = divmod(int(self.pair[rank]), self.size)
            at = at[alive[at] & (symbol[at] == left)]
            at = at[symbol[after[at]] == right]
            if not len(at):
                continue
            if left == right:
                # In a run of equal symbols every second pair falls away.
                chained = np.append(False, before[at[1:]] == at[:-1])
                start = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - start) % 2 == 0]
            gone = after[at]
            alive[gone] = False
            symbol[at] = self.made[rank]
            after[at] = after[gone]
            before[after[at]] = at
            for a, b in ((before[at], at), (at, after[at])):
                inside = (a != n) & (b != n)
                a, b = a[inside], b[inside]
                ranks = self.ranks(symbol[a], symbol[b])
                joins = ranks >= 0
                for r, place in zip(ranks[joins].tolist(), a[joins].tolist()):
                    if r not in more and r not in first:
                        heapq.heappush(active, r)
                    more[r].append(place)
        kept = np.flatnonzero(alive)
        return symbol[kept], np.diff(np.searchsorted(kept, np.append(0, ends)))

    def __call__(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all runs, one after the other, and how many each has."""
        words, code, owner, special = {}, [], [], {}
        for i, run in enumerate(runs):
            for part in self.specials.split(run) if self.specials and "<" in run else [run]:
                if part in self.special:
                    found = [part]
                    special[part] = self.special[part]
                else:
                    part = unicodedata.normalize("NFC", part)
                    part = part.lower() if "Σ" not in part else "".join(c.lower() for c in part)
                    if part.isalpha():
                        found = [part]
                    elif part[-1:] in (".", ",") and part[:-1].isalpha():
                        found = [part[:-1], part[-1]]
                    else:
                        found = self.words.findall(part)
                for word in found:
                    code.append(words.setdefault(word, len(words)))
                    owner.append(i)
        if not words:
            return np.zeros(0, np.int32), np.zeros(len(runs), np.int64)
        tokens, sizes = self.merge([b"-" if w in special else w.encode("utf-8", "replace") for w in words])
        starts = np.cumsum(sizes) - sizes
        for word, token in special.items():
            tokens[starts[words[word]]] = token
        code = np.array(code)
        return gather(tokens, starts[code], sizes[code]), np.bincount(np.array(owner), sizes[code], len(runs)).astype(np.int64)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The pieces of ``values`` of those sizes from those starts, joined."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(int(ends[-1]) if len(ends) else 0)]


class Memory:
    """Token ids of the runs met so far, kept in one array.

    When it is full, runs that were met only once are forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {}
        self.tokens, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.met = np.zeros(0, np.int64)

    def forget(self) -> None:
        """Keep the runs met again since the last time, if they leave room for new ones."""
        kept = np.flatnonzero(self.met > 1)
        if len(kept) > REMEMBERED // 2:
            return self.clear()
        names = list(self.place)
        self.place = {names[i]: at for at, i in enumerate(kept.tolist())}
        self.tokens, self.sizes = gather(self.tokens, self.starts[kept], self.sizes[kept]), self.sizes[kept]
        self.starts, self.met = np.cumsum(self.sizes) - self.sizes, np.zeros(len(kept), np.int64)

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after the other, and how many each has."""
        runs, count = _runs(texts)
        runs = runs.dictionary_encode()
        own = runs.dictionary.to_pylist()
        if len(self.place) > REMEMBERED:
            self.forget()
        new = [r for r in own if r not in self.place]
        if new:
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            tokens, sizes = self.encode(new)
            self.starts = np.concatenate([self.starts, len(self.tokens) + np.cumsum(sizes) - sizes])
            self.tokens, self.sizes = np.concatenate([self.tokens, tokens]), np.concatenate([self.sizes, sizes])
            self.met = np.concatenate([self.met, np.zeros(len(new), np.int64)])
        places, indices = np.fromiter((self.place[r] for r in own), np.int64, len(own)), runs.indices.to_numpy()
        self.met[places] += np.bincount(indices, minlength=len(own))
        at = places[indices]
        sizes = self.sizes[at]
        ends = np.append(0, np.cumsum(sizes))
        return gather(self.tokens, self.starts[at], sizes), np.diff(ends[np.append(0, np.cumsum(count))])


def _runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Runs between white space of all texts, and how many each text has.

    A comma or full stop that ends one after a letter is a run of its own: so there
    are far fewer different ones.
    """
    texts = pc.replace_substring_regex(texts.fill_null(""), r"([A-Za-z])([,.])(\s|$)", r"\1 \2\3")
    if any(pc.any(pc.match_substring(texts, c)).as_py() for c in "\x1c\x1d\x1e\x1f"):
        # Splitting would also cut at these four control characters.
        lists = pa.array([regex.findall(r"\S+", t) for t in texts.to_pylist()], pa.list_(pa.string()))
    else:
        lists = pc.utf8_split_whitespace(texts)
    runs = lists.flatten()
    full = pc.not_equal(runs, "")  # white space at either end leaves an empty run
    ends = np.append(0, np.cumsum(full.to_numpy(zero_copy_only=False)))
    return runs.filter(full), np.diff(ends[np.append(0, np.cumsum(lists.value_lengths().to_numpy()))])


@lru_cache(1)
def _encoder(rules: str) -> tuple[PairEncoder, Memory]:
    """Kept by a Python worker from one task to the next."""
    encoder = PairEncoder(rules)
    return encoder, Memory(encoder)


def slices(column: pa.Array, most: int = SLICE_CHARS) -> Iterator[pa.Array]:
    """Cut a column of texts into runs of rows of about ``most`` bytes."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(column):
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + most)))
        yield column.slice(first, last - first)
        first = last


def encode(documents: DataFrame, rules_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    ``rules_path`` names the tokenizer file, read once by the driver; its default
    is word_bpe_49k.json in TOKENIZER_DIR.  Returns the id, ``token_ids``, and
    ``decoded``: the tokens of the ids joined by spaces, as the file sets no other
    decoder.  NULL and empty texts have no tokens and decode to an empty text;
    repeated rows are encoded each.  Names of special tokens in a text become them.
    """
    with open(rules_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        rules = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, memory = _encoder(rules.value)
        names = {i: t for t, i in [*encoder.vocabulary.items(), *encoder.special.items()]}
        tokens = pa.array([names.get(i, "") for i in range(max(names) + 1)])
        for batch in batches:
            first = 0
            for texts in slices(batch.column(1)):
                ids, sizes = memory.texts(texts)
                ends = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
                ids = pa.array(ids)
                decoded = pc.binary_join(pa.ListArray.from_arrays(ends, tokens.take(ids)), " ")
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.ListArray.from_arrays(ends, ids), decoded], ["id", "token_ids", "decoded"])
                first += len(texts)
        memory.clear()  # the worker lives on after the task, beside other jobs

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(frugal(run), "id long, token_ids array<int>, decoded string").withColumnRenamed("id", id_col)
