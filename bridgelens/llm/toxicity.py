"""Toxicity of whole texts, also where words are disguised.

Writers disguise words by look-alike characters, by spacing or dotting letters out
and by repeating them.  A disguised run is read as a lattice of what each character
may stand for, and the likeliest path under a letter model is the word restored.
Restored words are scored by letter groups that toxic documents have more often.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.llm.bpe import slices
from bridgelens.llm.tables import bounded_sample, frugal

# Labelled documents of each class to learn from, distinct words remembered and taken
# apart at once, and letters of text scored at once.
SAMPLE_DOCS, REMEMBERED, TAKEN_APART, SLICE_CHARS = 1_600, 100_000, 10_000, 2_000_000
# Size of the table that tells which letter groups may have a weight.
TABLE_BITS = 20
# Letters up to here are counted for the letter model: those that marks and digits can
# stand for are all Latin, and so few have few triples in a corpus of any size.
LATIN = "\u024f"
# Share of toxic texts to expect.
TOXIC_SHARE = 0.2
# What each character may stand for besides itself.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e"}
# Log costs: a look-alike, a repeated letter left out, a mark between letters.
DISGUISE, REPEAT, MARK = 2.0, 0.5, 1.0

_disguised = regex.compile(r"\p{L}[^\p{L}]+\p{L}|[0-9@$!|+(€]\p{L}|\p{L}[0-9@$|+(€]")
_repeated = regex.compile(r"(\p{L})\1\1")
_edges = regex.compile(r"^[^\p{L}0-9@$!|+(€]+|[^\p{L}0-9@$]+$")
_long = regex.compile(r"(.)\1{2,}")


class LetterModel:
    """Chance of a letter after two others, smoothed by shorter histories."""

    def __init__(self, triples: dict[str, int]):
        self.three, self.two, self.one = triples, Counter(), Counter()
        self.after_two, self.after_one = Counter(), Counter()
        for letters, times in triples.items():
            self.after_two[letters[:2]] += times
            self.two[letters[1:]] += times
            self.after_one[letters[1]] += times
            self.one[letters[2]] += times
        self.total = sum(self.one.values()) + 1
        self.known: dict[str, float] = {}

    def cost(self, letters: str) -> float:
        if letters not in self.known:
            one = (self.one[letters[2]] + 0.1) / (self.total + 10)
            two = (self.two[letters[1:]] + 5 * one) / (self.after_one[letters[1]] + 5)
            self.known[letters] = -math.log((self.three.get(letters, 0) + 5 * two) / (self.after_two[letters[:2]] + 5))
        return self.known[letters]

    def restore(self, run: str) -> str:
        """The likeliest word behind a run of characters."""
        run = _long.sub(r"\1\1", run.lower())
        # Each path holds its cost and its letters, as a chain from the last to the first.
        paths, last = {"  ": (0.0, None)}, ""
        for c in run:
            choices = [(c, 0.0)] if c.isalpha() else []
            choices += [(x, DISGUISE) for x in LOOKALIKES.get(c, "")]
            skip = REPEAT if c == last else None if c.isalnum() else MARK
            new: dict[str, tuple[float, tuple | None]] = {}
            for history, (cost, word) in paths.items():
                if skip is not None and (history not in new or cost + skip < new[history][0]):
                    new[history] = cost + skip, word
                for letter, more in choices:
                    total, key = cost + more + self.cost(history + letter), history[1] + letter
                    if key not in new or total < new[key][0]:
                        new[key] = total, (letter, word)
            if new:  # a digit that looks like no letter is passed over
                paths = new
            last = c
        _, word = min((path for path in paths.items()), key=lambda path: path[1][0] + self.cost(path[0] + " "))[1]
        letters = []
        while word:
            letters.append(word[0])
            word = word[1]
        return "".join(reversed(letters))


def runs(text: str) -> list[str]:
    """Runs between white space; three or more lone characters in a row are one."""
    found = text.split()
    sizes = np.fromiter(map(len, found), np.int64, len(found)) == 1
    if not (sizes[2:] & sizes[1:-1] & sizes[:-2]).any():
        return found
    out, lone = [], []
    for run in [*found, ""]:
        if len(run) == 1:
            lone.append(run)
            continue
        out += ["".join(lone)] if len(lone) > 2 else lone
        lone = []
        out.append(run)
    return out[:-1]


def groups(word: str) -> list[str]:
    """The word and its groups of five letters, with its ends marked."""
    word = f"^{word}$"
    return [word, *[word[i : i + 5] for i in range(len(word) - 4)]]


def letter_codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def group_marks(codes: np.ndarray) -> np.ndarray:
    """A hash of each five letters in a row."""
    n = max(0, len(codes) - 4)
    mark = np.zeros(n, np.uint64)
    for i in range(5):
        mark *= np.uint64(0x9E3779B97F4A7C15)
        mark += codes[i : i + n]
    return mark * np.uint64(0xD6E8FEB86659FD93)


class Model:
    """Scores texts; small enough to send to every task."""

    def __init__(self, letters: LetterModel, weights: dict[str, float], line: np.ndarray):
        self.letters, self.weights, self.line = letters, weights, line

    @cached_property
    def known(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[str, float]]:
        """The weighted groups of five letters: a table of where their hashes begin, the
        hashes in order, and the weights; and the weights of whole words."""
        fives = [g for g in self.weights if len(g) == 5]
        marks = group_marks(letter_codes("".join(fives)))[::5]
        order, table = np.argsort(marks), np.zeros(1 << TABLE_BITS, bool)
        table[marks >> np.uint64(64 - TABLE_BITS)] = True
        weights = np.array([self.weights[g] for g in fives])
        return table, marks[order], weights[order], {g[1:-1]: w for g, w in self.weights.items() if g[0] == "^" and g[-1] == "$"}

    def word(self, run: str) -> str:
        bare = run.strip(".,")
        if not bare.isalpha():
            run = bare = _edges.sub("", run)
        if _repeated.search(bare) or not bare.isalpha() and _disguised.search(run):
            return self.letters.restore(run)
        return bare.lower()

    def weight(self, run: str) -> float:
        word, known = self.word(run), self.weights
        return max([known.get(g, 0.0) for g in groups(word)]) if word else 0.0

    def weighted(self, found: set[str]) -> dict[str, float]:
        """The runs that have a weight, and it.

        Plain words are laid out in one array and looked up together; runs that may be
        disguised are restored one by one.
        """
        plain, bare, left = [], [], []
        for run in found:
            word = run.strip(".,")
            if word.isalpha():
                plain.append(run)
                bare.append(word)
            else:
                left.append(run)
        out = {}
        if plain:
            table, marks, weights, whole = self.known
            text = "^" + "$\n^".join(bare) + "$\n"
            codes, lower = letter_codes(text), text.lower()
            repeated = np.flatnonzero((codes[2:] == codes[1:-1]) & (codes[1:-1] == codes[:-2]))
            left += [plain[i] for i in set(np.searchsorted(np.flatnonzero(codes == 10), repeated).tolist())]
            best = np.array([whole.get(word, 0.0) for word in lower[1:-2].split("$\n^")])
            codes = letter_codes(lower)
            own = group_marks(codes)
            at = np.flatnonzero(table[own >> np.uint64(64 - TABLE_BITS)])
            if len(at):
                place = np.minimum(np.searchsorted(marks, own[at]), len(marks) - 1)
                held = marks[place] == own[at]
                np.maximum.at(best, np.searchsorted(np.flatnonzero(codes == 10), at[held]), weights[place[held]])
            at = np.flatnonzero(best)
            out = dict(zip([plain[i] for i in at.tolist()], best[at].tolist()))
        out.update((run, self.weight(run)) for run in left)
        return {run: weight for run, weight in out.items() if weight}

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: a constant, the three strongest words, and how many are strong."""
        found = [runs(text) if text else [] for text in texts]
        weights, rows = self.weighted(set().union(*found)), np.zeros((len(texts), 5))
        rows[:, 0] = 1
        for row, own in zip(rows, found):
            own = np.array([0.0, 0.0, 0.0, *[weights[run] for run in own if run in weights]])
            row[1:4] = np.sort(own)[:-4:-1]
            row[4] = math.log1p(np.count_nonzero(own > 2))
        return rows

    def scores(self, column: pa.Array) -> np.ndarray:
        """Scores of a column of texts, a few million letters at a time."""
        rows = [self.features(texts.to_pylist()) for texts in slices(column, SLICE_CHARS)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros((0, 5)), *rows]) @ self.line, -30, 30)))


def count_groups(texts: list[tuple[str, int]], plain: Model) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """Texts that hold each letter group, by half of the texts and by class.

    Returns the place of each group, the counts, and the number of texts.
    """
    place: dict[str, int] = {}
    of: dict[str, np.ndarray] = {}
    held: dict[tuple[int, int], list[np.ndarray]] = {(h, bad): [] for h in (0, 1) for bad in (0, 1)}
    for i, (text, bad) in enumerate(texts):
        own = set(runs(text))
        for run in own.difference(of):
            of[run] = np.array([place.setdefault(g, len(place)) for g in groups(plain.word(run))], np.int32)
        held[i % 2, bad].append(np.unique(np.concatenate([np.zeros(0, np.int32), *map(of.__getitem__, own)])))
    counts = np.zeros((2, 2, len(place)), np.int64)
    for (half, bad), found in held.items():
        for own in found:
            counts[half, bad, own] += 1
    return place, counts, np.array([[len(held[h, bad]) for bad in (0, 1)] for h in (0, 1)])


def weigh(place: dict[str, int], counts: np.ndarray, docs: np.ndarray) -> dict[str, float]:
    """Log odds of the letter groups that toxic texts have more often."""
    clean, toxic = counts + 0.5
    odds = np.log(toxic / (docs[1] + 1)) - np.log(clean / (docs[0] + 1))
    # Less what chance may add, beyond the least that can be expected.
    odds -= 1.3 * np.sqrt(1 / toxic + 1 / clean) - 1.3
    odds[counts[1] < 3] = 0
    return {g: float(odds[i]) for g, i in place.items() if odds[i] > 0.5}


def fit(texts: list[str], toxic: list[int], letters: LetterModel) -> Model:
    """Learn letter groups, and a line over the strongest words of a text.

    Each half of the texts is described by groups learned from the other half, as
    new texts will be.
    """
    plain, both = Model(letters, {}, np.zeros(5)), list(zip(texts, toxic))
    place, counts, docs = count_groups(both, plain)
    x, y = [], []
    for learn, use in ((0, both[1::2]), (1, both[::2])):
        half = Model(letters, weigh(place, counts[learn], docs[learn]), np.zeros(5))
        x.append(half.features([t for t, _ in use]))
        y += [bad for _, bad in use]
    x, y = np.concatenate(x), np.array(y, float)
    # The sample has more toxic texts than there are; TOXIC_SHARE sets that right.
    weight = np.where(y == 1, TOXIC_SHARE / max(y.sum(), 1), (1 - TOXIC_SHARE) / max((1 - y).sum(), 1)) * len(y)
    line = np.zeros(5)
    for _ in range(30):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.5 * line
        line = line + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(5), slope)
    return Model(letters, weigh(place, counts.sum(axis=0), docs.sum(axis=0)), line)


def triples(words: dict[str, int]) -> Iterator[tuple[str, int]]:
    """Each three letters in a row in Latin words, and how often the words hold them.

    Words are taken apart some at a time, so the same letters may come again.
    """
    for some in batched(words.items(), TAKEN_APART):
        own = [(word, times) for run, times in some if (word := run.strip(".,").lower()).isalpha()]
        if not own:
            continue
        codes = letter_codes("".join([f"  {word} " for word, _ in own])).astype(np.int64)
        sizes = np.array([len(word) + 3 for word, _ in own])
        first = np.cumsum(sizes) - sizes
        times = np.where(np.maximum.reduceat(codes, first) <= ord(LATIN), [times for _, times in own], 0)
        times = np.repeat(times, sizes)
        times[first[1:] - 1] = times[first[1:] - 2] = 0  # these would reach into the next word
        kinds, place = np.unique((codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:])[times[:-2] > 0], return_inverse=True)
        total = np.bincount(place, times[:-2][times[:-2] > 0], len(kinds))
        for kind, often in zip(kinds.tolist(), total.tolist()):
            yield chr(kind >> 42) + chr(kind >> 21 & 0x1FFFFF) + chr(kind & 0x1FFFFF), int(often)


def letter_triples(documents: DataFrame, text_col: str = "text") -> dict[str, int]:
    """How often each three letters follow one another in the words of all texts.

    Two spaces stand before a word and one after it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        words: Counter = Counter()

        def count() -> None:
            for letters, times in triples(words):
                found[letters] += times
            words.clear()

        for batch in batches:
            for text in batch.column(0):
                words.update((text.as_py() or "").split())
                if len(words) > REMEMBERED:
                    count()
        count()
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["letters", "times"])

    rows = documents.select(F.col(text_col).cast("string").alias("text")).mapInArrow(frugal(run), "letters string, times long")
    return {r.letters: r.times for r in rows.groupBy("letters").agg(F.sum("times").alias("times")).collect()}


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fit on at most SAMPLE_DOCS whole texts of each class, with letters of all texts.

    ``labels`` has an id and 0 or 1 in ``label_col``; other rows are left aside.  The
    sample is picked by ids and hashes of texts, so that only its texts are moved.
    """
    marks = documents.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"))
    known = marks.join(labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")), "id")
    chosen = [r for bad in (0, 1) for r in bounded_sample(known.where(F.col("toxic") == bad), SAMPLE_DOCS, "mark").collect()]
    spark = documents.sparkSession
    sample = spark.createDataFrame([(r.id, r.mark, r.toxic) for r in chosen], "id long, mark long, toxic int")
    texts = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("text")).join(F.broadcast(sample), ["id", "mark"])
    # Rows that repeat an id and its text count once.
    found = sorted({(hash_text(r.text), r.toxic, r.text) for r in texts.toLocalIterator()})
    return fit([text for *_, text in found], [toxic for _, toxic, _ in found], LetterModel(letter_triples(documents, text_col)))


def hash_text(text: str) -> int:
    """Order that mixes the classes and does not depend on how rows arrive."""
    return zlib.crc32(text.encode("utf-8", "replace"))


def score(documents: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1; 0.5 and more counts as toxic.

    Returns the id, ``score`` and ``predicted``.  NULL and empty texts score as a
    text without any toxic word; repeated rows are scored each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(batch.column(1)))], ["id", "score"])

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(frugal(run), "id long, score double")
    return found.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def reject(documents: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, that do not score as toxic.

    NULL and empty texts stay; rows that repeat a text stay or go together.
    """
    shared, at = documents.sparkSession.sparkContext.broadcast(model), documents.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(batch.column(at)) < 0.5))

    return documents.mapInArrow(frugal(run), documents.schema)
