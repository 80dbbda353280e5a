"""Quality of whole texts by an additive model with pairwise interactions.

A text is described by a few shares and means.  Each feature has a table of scores, one
for each of its bins, and so have a few pairs of features.  The tables are learned by
boosting: shallow trees are fitted to one table after another, again and again, and
added up in them.  A score is then a sum of table entries, and can be read as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.llm.tables import bounded_sample

# Most labelled texts to learn from.
SAMPLE_ROWS = 20_000
# Bins of a feature, alone and in a pair; pairs kept; rounds over all tables.
BINS, PAIR_BINS, PAIRS, ROUNDS = 32, 8, 6, 150
# Share of a tree that is added, and what steadies leaves of few texts.
RATE, STEADY = 0.2, 2.0

FEATURES = ("length", "capitals", "digits", "stops", "marks", "white_space", "beyond_ascii", "word_length", "distinct_words", "line_words", "repeated_lines", "marked_words", "doubled_words")

_kind = np.full(256, 6)
_kind[:128] = 4
for _bytes, _k in ((range(97, 123), 0), (range(65, 91), 1), (range(48, 58), 2), (b".,", 3), ((32, *range(9, 14)), 5)):
    _kind[list(_bytes)] = _k


def describe_text(text: str | None) -> list[float]:
    """The FEATURES of a whole text; all zero where there is none."""
    if not text:
        return [0.0] * len(FEATURES)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    lower, upper, digits, stops, marks, white, beyond = np.bincount(_kind, np.bincount(data, minlength=256), 7).tolist()
    words, lines, size = text.split(), [line for line in text.split("\n") if line], len(data)
    n = max(len(words), 1)
    return [
        float(np.log(size)), upper / max(upper + lower, 1), digits / size, stops / size, marks / size, white / size, beyond / size,
        (size - white) / n, len(set(words)) / n, n / max(len(lines), 1), 1 - len(set(lines)) / max(len(lines), 1), min(1.0, marks / n), sum(map(eq, words, words[1:])) / n,
    ]


def tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> tuple[np.ndarray, float]:
    """The best shallow tree over a table's bins: its value in each, and its gain.

    ``slope`` and ``weight`` are the first two derivatives of the loss, summed by bin,
    along one axis or two.  Every node is cut in two along one axis.
    """
    total, mass = slope.sum(), weight.sum()
    best, at = 1e-9, None
    for axis in range(slope.ndim) if depth else ():
        others = tuple(i for i in range(slope.ndim) if i != axis)
        left, own = np.cumsum(slope.sum(axis=others))[:-1], np.cumsum(weight.sum(axis=others))[:-1]
        gain = left**2 / (own + STEADY) + (total - left) ** 2 / (mass - own + STEADY) - total**2 / (mass + STEADY)
        if len(gain) and gain.max() > best:
            best, at = float(gain.max()), (axis, int(gain.argmax()) + 1)
    if at is None:
        return np.full(slope.shape, total / (mass + STEADY)), 0.0
    parts = [tree(s, w, depth - 1) for s, w in zip(np.split(slope, [at[1]], at[0]), np.split(weight, [at[1]], at[0]))]
    return np.concatenate([values for values, _ in parts], at[0]), best + sum(gain for _, gain in parts)


class Model:
    """Tables of scores; small enough to send to every task."""

    def __init__(self, edges: list[np.ndarray], base: float):
        self.edges, self.base = edges, base
        # A table by the features it is for: one, or a pair.
        self.tables: dict[tuple[int, ...], np.ndarray] = {(f,): np.zeros(BINS) for f in range(len(edges))}

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, f], "right") for f, e in enumerate(self.edges)])

    def place(self, bins: np.ndarray, table: tuple[int, ...]) -> np.ndarray:
        """Entry of each text in a table laid out flat."""
        if len(table) == 1:
            return bins[table[0]]
        a, b = (bins[f] * PAIR_BINS // BINS for f in table)
        return a * PAIR_BINS + b

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of a good text for each row of features."""
        bins = self.bins(x)
        total = np.full(len(x), self.base)
        for features, table in self.tables.items():
            total += table.ravel()[self.place(bins, features)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray) -> Model:
    """Learn the tables of single features, then those of the pairs that add most.

    Every fifth text is kept aside to tell after which round to stop.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    edges = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) for column in x.T] if len(x) else [np.zeros(0)] * len(FEATURES)
    model = Model(edges, float(np.log(share / (1 - share))))
    bins, aside = model.bins(x), np.arange(len(y)) % 5 == 4
    total = np.full(len(y), model.base)

    def derivatives(place: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        sums = [np.bincount(place[~aside], v[~aside], int(np.prod(shape))).reshape(shape) for v in (y - p, p * (1 - p))]
        return sums[0], sums[1]

    def loss() -> float:
        return float(np.logaddexp(0, np.where(y == 1, -total, total))[aside].sum())

    def boost(tables: list[tuple[int, ...]]) -> None:
        nonlocal total
        places = {t: model.place(bins, t) for t in tables}
        best, kept, since = loss(), ({t: model.tables[t].copy() for t in tables}, total.copy()), 0
        for _ in range(ROUNDS):
            for t in tables:
                step = RATE * tree(*derivatives(places[t], model.tables[t].shape))[0]
                model.tables[t] += step
                total += step.ravel()[places[t]]
            now, since = loss(), since + 1
            if now < best:
                best, kept, since = now, ({t: model.tables[t].copy() for t in tables}, total.copy()), 0
            if since == 10:
                break
        model.tables.update(kept[0])
        total = kept[1]

    boost(list(model.tables))
    shape = (PAIR_BINS, PAIR_BINS)
    pairs = [(a, b) for a in range(len(edges)) for b in range(a)]
    gains = {p: tree(*derivatives(model.place(bins, p), shape))[1] for p in pairs}
    chosen = sorted(pairs, key=lambda p: (-gains[p], p))[:PAIRS]
    model.tables.update({p: np.zeros(shape) for p in chosen})
    boost(chosen)
    return model


def describe(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``features`` of every whole text, in the order of FEATURES.

    NULL and empty texts have zeros; repeated rows are described each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [describe_text(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["id", "features"])

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "id long, features array<double>").withColumnRenamed("id", id_col)


def train(labelled: DataFrame, label_col: str = "quality") -> Model:
    """Fit on ``features`` and labels 0 or 1 of at most SAMPLE_ROWS texts.

    Texts with equal features and labels count once, and rows with a NULL label not at
    all.  Without labelled rows every text scores one half.
    """
    rows = labelled.select("features", F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    found = bounded_sample(rows, SAMPLE_ROWS, "features", "label").collect()
    return fit(np.array([r.features for r in found]).reshape(-1, len(FEATURES)), np.array([r.label for r in found], float))


def score(described: DataFrame, model: Model, id_col: str = "doc_id", least: float = 0.3) -> DataFrame:
    """Score described texts from 0 to 1; ``least`` and more is ``predicted`` as good."""
    shared = described.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(x))], ["id", "score"])

    found = described.select(F.col(id_col).alias("id"), "features").mapInArrow(run, "id long, score double")
    return found.select(F.col("id").alias(id_col), "score", (F.col("score") >= least).cast("int").alias("predicted"))
