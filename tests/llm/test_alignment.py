"""Token alignment against a plain loop over the tokens of two libraries."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from bridgelens.llm import alignment

TEXTS = [None, "", " ", "Hello, World.", "hello world", "a  b \n c\t<s> <unk><|endoftext|> x\r\n", "▁ is changed", "你好 é\x00 😀😀", "don't I'LL 12345 x²",
         "Hello, World.", "ต้นไม้ใหญ่อยู่กลางทุ่ง " * 30, "zqxjkv" * 300, "\n" * 700]


@pytest.fixture(scope="module")
def kinds():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as rules, open(f"{folder}/piece_bpe_32k.model", "rb") as model:
        return alignment.ByteRules(rules.read()), alignment.Pieces(model.read())


def plain_groups(text):
    """Groups of ids, from the libraries' own tokens and the bytes they stand for."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    if not text or "▁" in text:
        return []
    letters = {c: b for b, c in enumerate(alignment._byte_letters())}
    a = [(i, len(bytes(letters[c] for c in first.id_to_token(i)))) for i in first.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, 1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode())) for i in second.encode(text)]
    ends = [set(np.cumsum([n for _, n in side]).tolist()) for side in (a, b)]
    cuts, groups = sorted(ends[0] & ends[1]), []
    for side in (a, b):
        place, own = 0, defaultdict(list)
        for i, n in side:
            place += n
            own[next(c for c in cuts if c >= place)].append(i)
        groups.append([own[c] for c in cuts])
    return list(zip(*groups))


@pytest.mark.parametrize("broadcast", [0, 1000])
def test_alignment_matches_a_plain_loop(spark, broadcast):
    rows = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int, id string")
    aligned = alignment.align(rows)
    texts = {r.doc_id: r.groups for r in aligned.collect()}
    found = {r.doc_id: r for r in alignment.rate_links(aligned.drop("groups"), broadcast).collect()}
    groups = {i: plain_groups(t) for i, t in enumerate(TEXTS)}
    links = {i: Counter((a, b) for left, right in own for a in left for b in right) for i, own in groups.items()}
    held, most = Counter(), Counter()
    for own in links.values():
        held.update(own.keys())
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    for i, own in groups.items():
        assert texts[i] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), links[i].total())
        assert r.n_best == sum(n for (a, b), n in links[i].items() if held[a, b] == most[a])
        assert r.count_sum == sum(n * held[p] for p, n in links[i].items())


def test_wide_groups_and_long_texts(kinds, monkeypatch):
    rng, aligner = random.Random(1), alignment.Aligner(*kinds)
    texts = ["".join(rng.choices("ab cdé ñ你\n", k=n)) for n in (1, 50, 4000, 20000)]
    plain = [c.to_pylist() for c in aligner.align(texts)]
    monkeypatch.setattr(alignment, "WIDE", 1)
    monkeypatch.setattr(alignment, "LANE", 7)
    assert [c.to_pylist() for c in aligner.align(texts)] == plain


def test_very_long_white_space_is_encoded(kinds):
    text = "x" + " " * 1_000_000 + "y"
    ids = kinds[0].one(text).tolist()
    assert b"".join(kinds[0].bytes[i] for i in ids).decode() == text


def test_no_documents(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.rate_links(alignment.align(rows)).count() == 0
