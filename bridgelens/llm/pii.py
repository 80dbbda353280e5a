"""Personal data in whole texts: fixed patterns, and a model for other spellings.

The model reads characters in both directions with two small recurrent networks
(LSTM); a conditional random field over its scores decides which characters belong
to an e-mail, ip address, card or phone number.  It is trained in numpy on labelled
spans, written anew in spellings that the patterns do not know.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgelens.llm.tables import bounded_sample, frugal, rewrite_texts

KINDS = ("email", "ip", "card", "phone")
# Labelled documents to learn from; characters read around each labelled span.
SAMPLE_DOCS = 1_500
# Characters of a window, and from one window to the next.
WINDOW, STRIDE = 64, 32
HIDDEN, STEPS, BATCH, RATE = 16, 160, 96, 0.02

_domain = regex.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_local = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where its digits do, which keeps long runs cheap.
_ip = regex.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_card = regex.compile(r"[0-9](?:[\x20-]?[0-9])++")
_phone = regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_mark = regex.compile(r"[0-9@]")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start, then in the order of KINDS."""
    found: list[Span] = []
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _local:
            start -= 1
        domain = _domain.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            found.append((start, last, "email"))
        at = text.find("@", max(at + 1, last))
    if regex.search("[0-9]", text):
        found += [(*m.span(), "ip") for m in _ip.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip("0") for part in m[0].split(".")))]
        for m in _card.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
        if "+" in text:
            found += [(*m.span(), "phone") for m in _phone.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def symbols(text: str) -> np.ndarray:
    """A small class per character: marks by themselves, digits, letters by case."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _CLASS[np.minimum(codes, 128)]


_MARKS = "@.-+()_% /:=\n,"
_CLASS = np.zeros(129, np.int64)
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123], _CLASS[128] = 1, 2, 3, 4
_CLASS[[ord(c) for c in _MARKS]] = np.arange(5, 5 + len(_MARKS))
CLASSES = 5 + len(_MARKS) + 1  # the last fills windows up
TAGS = len(KINDS) + 1


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Tagger:
    """Bidirectional LSTM over character classes with CRF transitions."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.p = {"out": rng.normal(0, 0.1, (2 * HIDDEN + 1, TAGS)), "move": np.eye(TAGS) * 1.0}
        for way in "fb":
            self.p["in_" + way] = rng.normal(0, 0.3, (CLASSES, 4 * HIDDEN))
            self.p["own_" + way] = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
            self.p["in_" + way][:, HIDDEN : 2 * HIDDEN] += 1  # remember at first

    def _read(self, x: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        h = c = np.zeros((len(x), HIDDEN))
        out = np.empty((x.shape[1], len(x), HIDDEN))
        for t in range(x.shape[1]) if way == "f" else reversed(range(x.shape[1])):
            gates = self.p["in_" + way][x[:, t]] + h @ self.p["own_" + way]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g, before, above = np.tanh(gates[:, 3 * HIDDEN :]), c, h
            c = f * c + i * g
            h = o * np.tanh(c)
            out[t] = h
            if keep is not None:
                keep.append((t, i, f, o, g, before, above, c))
        return out

    def scores(self, x: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Tag scores of windows of classes, by place, window and tag."""
        both = [self._read(x, way, None if keep is None else keep.setdefault(way, [])) for way in "fb"]
        h = np.concatenate([*both, np.ones((*both[0].shape[:2], 1))], axis=2)
        if keep is not None:
            keep["h"] = h
        return h @ self.p["out"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """Best tags of each window, by window and place (Viterbi)."""
        scores = self.scores(x)
        best, back = scores[0], []
        for row in scores[1:]:
            paths = best[:, :, None] + self.p["move"]
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + row
        tags = [best.argmax(axis=1)]
        for step in reversed(back):
            tags.append(step[np.arange(len(x)), tags[-1]])
        return np.array(tags[::-1]).T

    def gradient(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean log loss of the true tags, and its slope by each parameter."""
        keep: dict = {}
        scores, move = self.scores(x, keep), self.p["move"]
        length, n, _ = scores.shape
        ahead, after = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = np.logaddexp.reduce(ahead[t - 1][:, :, None] + move, axis=1) + scores[t]
        for t in reversed(range(length - 1)):
            after[t] = np.logaddexp.reduce(move + (after[t + 1] + scores[t + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        slope = np.exp(ahead + after - total[:, None])
        pairs = ahead[:-1, :, :, None] + move + (scores[1:] + after[1:])[:, :, None, :] - total[:, None, None]
        grads = {"move": np.exp(pairs).sum(axis=(0, 1))}
        np.subtract.at(grads["move"], (y[:, :-1], y[:, 1:]), 1)
        place, row = np.arange(length)[:, None], np.arange(n)
        loss = total.sum() - scores[place, row, y.T].sum() - move[y[:, :-1], y[:, 1:]].sum()
        slope[place, row, y.T] -= 1
        grads["out"] = np.einsum("tnh,tnk->hk", keep["h"], slope)
        above = slope @ self.p["out"].T
        for k, way in enumerate("fb"):
            own, dh, dc = above[:, :, k * HIDDEN : (k + 1) * HIDDEN], 0.0, 0.0
            into, inner = np.zeros_like(self.p["in_" + way]), np.zeros_like(self.p["own_" + way])
            for t, i, f, o, g, before, last, c in reversed(keep[way]):
                dh, bent = own[t] + dh, np.tanh(c)
                dc = dc + dh * o * (1 - bent**2)
                gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                np.add.at(into, x[:, t], gates)
                inner += last.T @ gates
                dh, dc = gates @ self.p["own_" + way].T, dc * f
            grads["in_" + way], grads["own_" + way] = into, inner
        return loss / n, {k: g / n for k, g in grads.items()}

    def fit(self, x: np.ndarray, y: np.ndarray) -> None:
        """Adam over random batches of windows."""
        rng, first, second = np.random.default_rng(3), {k: 0.0 for k in self.p}, {k: 0.0 for k in self.p}
        for step in range(1, STEPS + 1 if len(x) else 0):
            pick = rng.integers(0, len(x), BATCH)
            _, grads = self.gradient(x[pick], y[pick])
            for k, g in grads.items():
                g = np.clip(g, -5, 5)
                first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.98 * second[k] + 0.02 * g * g
                rate = RATE * min(1.0, 2 * (1 - step / (STEPS + 1)))
                self.p[k] = self.p[k] - rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.98**step)) + 1e-8)


def respell(value: str, kind: str, rng: np.random.Generator) -> str:
    """Another way to write a labelled value; a third stay as they are."""
    way = rng.integers(3)
    if kind == "phone" and way:
        digits = "".join(c for c in value if c.isdigit())[-10:]
        return f"({digits[:3]}) {digits[3:6]}-{digits[6:]}" if way == 1 else f"{digits[:3]}-{digits[3:6]}-{digits[6:]}"
    if kind == "email" and way:
        return value.replace("@", " @ " if way == 1 else "(@)")
    if kind == "card" and way:
        return (" " if way == 1 else ".").join(regex.findall("....?", value))
    return value


def windows(text: str, spans: list[Span], rng: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Training windows around labelled spans and around other digits."""
    taken = [(a, b) for a, b, _ in spans]
    others = [m.start() for m in _mark.finditer(text) if not any(a <= m.start() < b for a, b in taken)]
    chosen = [*spans, *((at, at, "") for at in (rng.choice(others, min(3, len(others)), replace=False).tolist() if others else []))]
    for a, b, kind in chosen:
        before, after = text[max(0, a - WINDOW) : a], text[b : b + WINDOW]
        if kind and _mark.search(before[-WINDOW // 2 :] + after[: WINDOW // 2]):
            continue  # its neighbours have labels of their own
        value = respell(text[a:b], kind, rng) if kind else ""
        shift = int(rng.integers(4, WINDOW - 12))
        before = before[len(before) - min(shift, len(before)) :]
        tags = np.array([0] * len(before) + [KINDS.index(kind) + 1 if kind else 0] * len(value) + [0] * len(after))
        x, y = np.full(WINDOW, CLASSES - 1), np.zeros(WINDOW, np.int64)
        own = symbols(before + value + after)[:WINDOW]
        x[: len(own)], y[: len(own)] = own, tags[:WINDOW]
        if kind or not any(a - shift < e and s < a - shift + WINDOW for s, e in taken):
            yield x, y


def train(labelled: DataFrame, text_col: str = "text") -> Tagger:
    """Fit on at most SAMPLE_DOCS documents that the patterns label, none of 100,000 characters or more."""
    rows = labelled.select(F.col(text_col).alias("text")).where(F.length("text") < 100_000).where(F.col("text").rlike("[0-9]"))
    texts = sorted({r.text for r in bounded_sample(rows, SAMPLE_DOCS, "text").collect()})
    rng, tagger = np.random.default_rng(9), Tagger()
    found = [w for text in texts for w in windows(text, pattern_spans(text), rng)]
    if found:
        tagger.fit(np.array([x for x, _ in found]), np.array([y for _, y in found]))
    return tagger


def model_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the model finds in each text.

    All kinds hold a digit or an @, so only windows with one are read.  Windows
    overlap by half; each character keeps the tag from the window in whose middle it
    lies, and runs of one tag, over all windows of a text, become spans.
    """
    places, rows = [], []
    for i, text in enumerate(texts):
        marked = sorted({w for m in _mark.finditer(text) for w in (m.start() // STRIDE - 1, m.start() // STRIDE)})
        if marked:
            own = np.concatenate([np.full(STRIDE, CLASSES - 1), symbols(text), np.full(2 * WINDOW, CLASSES - 1)])
            for w in marked:
                places.append((i, w * STRIDE))
                rows.append(own[(w + 1) * STRIDE : (w + 1) * STRIDE + WINDOW])
    found: list[list[Span]] = [[] for _ in texts]
    tags: dict[int, dict[int, int]] = {}
    quarter = WINDOW // 4
    for first in range(0, len(rows), 2048):
        decoded = tagger.decode(np.array(rows[first : first + 2048]))
        for k in np.flatnonzero(decoded.any(axis=1)).tolist():
            i, start = places[first + k]
            middle = decoded[k, quarter : WINDOW - quarter]
            for j in np.flatnonzero(middle).tolist():
                if 0 <= start + quarter + j < len(texts[i]):  # not what fills windows up
                    tags.setdefault(i, {})[start + quarter + j] = int(middle[j])
    for i, own in tags.items():
        for at in sorted(own):
            kind = KINDS[own[at] - 1]
            if found[i] and found[i][-1][1] == at and found[i][-1][2] == kind:
                found[i][-1] = (found[i][-1][0], at + 1, kind)
            else:
                found[i].append((at, at + 1, kind))
    return found


def _plausible(text: str, kind: str) -> bool:
    digits = "".join(c for c in text if "0" <= c <= "9")
    if kind == "email":
        return "@" in text and "." in text
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return 10 <= len(digits) <= 15 if kind == "phone" else 4 <= len(digits) <= 12 and text.count(".") == 3


def find(texts: list[str | None], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and those with the model's added."""
    texts = [t or "" for t in texts]
    out = []
    for text, more in zip(texts, model_spans(texts, tagger)):
        base = pattern_spans(text)
        new = []
        for a, b, kind in more:
            while a < b and text[a].isspace():
                a += 1
            while a < b and (text[b - 1].isspace() or text[b - 1] in ".,"):
                b -= 1
            if a < b and _plausible(text[a:b], kind) and not any(a < e and s < b for s, e, _ in base):
                new.append((a, b, kind))
        out.append((base, sorted(base + new, key=lambda s: (s[0], KINDS.index(s[2])))))
    return out


SPANS = "array<struct<start:int,end:int,kind:string>>"


def masked(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span replaced by its kind in angle brackets."""
    out, last = [], 0
    for a, b, name in spans:
        if a >= last:
            out += [text[last:a], f"<{name}>"]
        last = max(last, b)
    return "".join([*out, text[last:]]) if out else text


def mask(documents: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """The same rows and columns with personal data in the texts masked."""
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    return rewrite_texts(documents, lambda texts: [masked(t, s) for t, (_, s) in zip(texts, find(texts, shared.value))], text_col)


def annotate(documents: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every whole text, in code points.

    Returns the id, ``base`` (spans of the patterns) and ``spans`` (those and the
    model's).  NULL and empty texts hold no spans; repeated rows are read each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = find(texts, shared.value)
            lists = [pa.array([[dict(zip(("start", "end", "kind"), s)) for s in row[k]] for row in found], kind) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["id", "base", "spans"])

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(frugal(run), f"id long, base {SPANS}, spans {SPANS}").withColumnRenamed("id", id_col)
