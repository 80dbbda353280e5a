"""Language of whole texts: the dictionary that compresses a text best wins.

For each language a dictionary of raw sample text is cut from labelled documents.
A text is compressed with each of them, in pieces, so that also late in a long text
the dictionary and not the text itself supplies what repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents sampled per language, and characters taken from each.
SAMPLE_DOCS, SAMPLE_CHARS = 400, 400
DICTIONARY_BYTES = 110_000
# A language with less than this share of the text that the richest one has is not learned.
LEAST_SHARE = 0.1
PIECE_BYTES = 2_000
# Share of its size by which a text must compress better than with the next
# language for the answer to count as sure.
MARGIN = 0.01

_letter = regex.compile(r"\p{L}")


def train(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, bytes]:
    """A raw dictionary per language from at most SAMPLE_DOCS documents of each.

    The documents are those with the smallest hashes of their texts, so the sample
    does not depend on the order of rows and takes each repeated text once.  Each gives
    SAMPLE_CHARS characters from a place that its hash picks.  Dictionaries are equally
    long, as a longer one compresses every text better; a language with less than
    LEAST_SHARE of the text of the richest would make all of them too short and gets none.
    """
    mark = F.xxhash64(text_col)
    start = (F.pmod(mark, F.greatest(F.length(text_col) - SAMPLE_CHARS, F.lit(0)) + 1) + 1).cast("int")
    rows = labelled.select(F.col(lang_col).alias("lang"), F.substr(F.col(text_col), start, F.lit(SAMPLE_CHARS)).alias("text"), mark.alias("mark"))
    rows = rows.where("lang is not null and text rlike '\\\\p{L}'").groupBy("lang", "mark").agg(F.min("text").alias("text"))
    # Bits of the hash alone thin out large inputs before any row is compared.
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, 2 * SAMPLE_DOCS / n + 0.001))) for k, n in counts.items()], F.lit(1.0))
    thin = rows.where(F.pmod(F.xxhash64("mark"), F.lit(1_000_000)) < share * 1_000_000)
    texts: dict[str, list[str]] = {k: [] for k in counts}
    for r in thin.orderBy("lang", "mark").toLocalIterator():
        if len(texts[r.lang]) < SAMPLE_DOCS:
            texts[r.lang].append(r.text)
    # The end of a dictionary is the cheapest to refer to; all get the same size.
    joined = {k: "\n".join(v).encode() for k, v in texts.items() if v}
    richest = min(DICTIONARY_BYTES, max(map(len, joined.values()), default=0))
    joined = {k: v for k, v in joined.items() if len(v) >= LEAST_SHARE * richest}
    size = min([DICTIONARY_BYTES, *map(len, joined.values())])
    return {k: joined[k][-size:] for k in sorted(joined)}


def classify(documents: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns the id, ``lang_pred``, ``score`` (0 to 1, the estimated certainty) and
    ``sure``: false where the margin to the next language is narrow.  NULL texts
    and texts without a letter get ``und``, 0 and false, as does every text if
    there are no dictionaries.  Ties go to the first language by name.
    """
    names = list(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = [zstandard.ZstdCompressor(level=3, dict_data=_prepared(dictionaries[k]), write_content_size=False, write_checksum=False) for k in names]
        for batch in batches:
            out = []
            for text in batch.column(1):
                text = text.as_py()
                if not text or not packers or not _letter.search(text):
                    out.append(("und", 0.0, False))
                    continue
                raw = text.encode("utf-8", "replace")
                sizes = np.zeros(len(packers))
                for first in range(0, len(raw), PIECE_BYTES):
                    piece = raw[first : first + PIECE_BYTES]
                    sizes += [len(p.compress(piece)) for p in packers]
                best = int(sizes.argmin())
                shares = np.exp((sizes[best] - sizes) / sizes[best] * 40)
                margin = np.partition(sizes, 1)[1] - sizes[best] if len(sizes) > 1 else sizes[best]
                out.append((names[best], float(1 / shares.sum()), bool(margin >= MARGIN * sizes[best])))
            columns = list(zip(*out)) if out else [[]] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(list(x), t) for x, t in zip(columns, (pa.string(), pa.float64(), pa.bool_())))], ["id", "lang_pred", "score", "sure"])

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "id long, lang_pred string, score double, sure boolean").withColumnRenamed("id", id_col)


def _prepared(content: bytes) -> zstandard.ZstdCompressionDict:
    prepared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    prepared.precompute_compress(level=3)
    return prepared
