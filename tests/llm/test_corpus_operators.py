"""Each operator against brute force, an exact round trip or known answers."""

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bridgelens.llm import bpe, decontamination, jaccard_join, language, nearest, pii, sharding, token_files, toxicity, url_reputation

WORDS = [f"w{i}" for i in range(3000)]
SCHEMA = "doc_id long, text string, n int, id string"  # two columns that clash with inner names


def frame(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, 0, "x") for i, t in texts], schema)


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.mark.parametrize("k, percent", [(3, 90), (5, 80)])
def test_near_copies_match_brute_force(spark, k, percent):
    rng, texts = random.Random(k), []
    for size in (3, 8, 20, 60, 200):
        for _ in range(5):
            base = prose(rng, size).split()
            for _ in range(9):
                copy = list(base)
                for _ in range(rng.randrange(0, max(2, size // 12))):
                    copy[rng.randrange(len(copy))] = rng.choice(WORDS)
                texts.append(" ".join(copy))
    texts += [None, "", " \n ", "One", "one", "one  ONE"]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set())
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((top(i), top(j)))
                root[y] = x
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(frame(spark, enumerate(texts)), k, percent).collect()}
    assert found == {i: (len(s), top(i)) for i, s in enumerate(sets)}


def test_leaks_are_found_and_others_left_alone(spark):
    rng = random.Random(1)
    items = [prose(rng, n) for n in (12, 25, 50)]
    edited = items[1].split()
    edited[12] = "changed"
    texts = [prose(rng, 300), f"{prose(rng, 37)} {items[0].upper()}, {prose(rng, 90)}", f"x {' '.join(edited)}", items[2], None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.find_leaks(frame(spark, enumerate(texts)), benchmark).collect()}
    assert found == {(1, 0, 0), (2, 1, 1), (3, 2, 0)}
    assert {r.doc_id for r in decontamination.without_leaks(frame(spark, enumerate(texts)), benchmark).collect()} == {0, 4, 5}


def test_every_copy_within_the_limit_is_found(spark):
    rng, texts, items = random.Random(7), [], []
    for n in (12, 14, 20, 35, 40, 59) * 20:
        items.append(prose(rng, n))
        copy = items[-1].split()
        for i in range(int(n * 0.15)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randrange(2)] = [f"new{i}"] * rng.randrange(2)
        texts.append(f"{prose(rng, rng.randrange(40))} {' '.join(copy)} {prose(rng, 30)}")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(frame(spark, enumerate(texts)), benchmark).collect()}
    assert found == {(i, i) for i in range(len(items))}


def test_short_items_and_scripts_without_spaces_are_found(spark):
    items = ["Name the capital of Peru", "one", "水的沸点是多少度", "a b c d e f g"]
    texts = ["so: name the CAPITAL of peru?", "none of these", "请问水的沸点是多少度呢", "水的沸点是多少", "x a b c d X f g", "that one", "name the capital of Chile"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits) for r in decontamination.find_leaks(frame(spark, enumerate(texts)), benchmark).collect()}
    assert found == {(0, 0, 0), (2, 2, 0), (3, 2, 1), (4, 3, 1), (5, 1, 0)}


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ba", "ko", "mi", "tu"], "bb": ["sch", "ein", "ung", "er"], "cc": ["eau", "oir", "les", "qu"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 5))) for _ in range(80))

    labelled = spark.createDataFrame([(lang, text(lang)) for lang in syllables for _ in range(40)], "lang string, text string")
    texts = [text(lang) for lang in syllables] + [None, "", "123 !"]
    found = language.classify(frame(spark, enumerate(texts)), language.train(labelled)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["aa", "bb", "cc", "und", "und", "und"]


def test_a_rare_language_leaves_the_others_alone(spark):
    rng = random.Random(4)
    syllables = {"aa": ["ba", "ko", "mi", "tu", "re"], "bb": ["ba", "ko", "mi", "ru", "te"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(2, 5))) for _ in range(60))

    labelled = [(lang, text(lang)) for lang in syllables for _ in range(60)] + [("rare", "a single short text of its own")]
    known = language.train(spark.createDataFrame(labelled, "lang string, text string"))
    assert list(known) == ["aa", "bb"]
    found = language.classify(frame(spark, [(i, text(["aa", "bb"][i % 2])) for i in range(60)]), known).collect()
    assert sum(r.lang_pred == ["aa", "bb"][r.doc_id % 2] for r in found) >= 57


def test_shards_fit_and_hold_every_row(spark):
    rng = random.Random(3)
    texts = [(i, "é" * rng.randrange(0, 400)) for i in range(500)] + [(None, None), (7, "same"), (7, "same")]
    found = sharding.assign(frame(spark, texts), 5000, ["doc_id"]).collect()
    sizes = {}
    for r in found:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.bytes
    assert len(found) == len(texts) and max(sizes.values()) <= 5000
    assert all(r.shard_bytes == sizes[r.shard] for r in found)
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    assert sharding.assign(frame(spark, []), 5000, ["doc_id"]).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    x = np.random.default_rng(4).standard_normal((400, 16))
    x[10] = x[11] = x[12]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest(vectors, vectors.where("vec_id % 50 = 0 or vec_id = 11"), 5).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    for query in (0, 11, 50, 350):
        cosine = (unit @ unit[query]).round(12)
        best = sorted((i for i in range(400) if i != query), key=lambda i: (-cosine[i], i))[:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == best


def test_neighbours_around_far_centres_are_found(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PER_CENTRE", 50)
    monkeypatch.setattr(nearest, "BLOCK", 700)
    x = np.random.default_rng(6).standard_normal((3000, 32))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest.nearest(vectors, vectors.where("vec_id % 3 = 0"), 5).collect()}
    cosine = (x / np.linalg.norm(x, axis=1)[:, None])[::3] @ (x / np.linalg.norm(x, axis=1)[:, None]).T
    cosine[np.arange(1000), np.arange(0, 3000, 3)] = -2
    best = {(3 * i, int(j)) for i, row in enumerate(np.argsort(-cosine, axis=1)[:, :5]) for j in row}
    assert len(found) == len(best) and len(found & best) >= 0.99 * len(best)


def test_urls_by_rule_and_reputation(spark):
    urls = ["http://A.Example.org/es/1?x", "https://x.org/a#b", "http://bad.net/1", "http://good.net", "nothing", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.net", 1)] * 60 + [("good.net", 0)] * 60 + [(None, 1), ("x.org", None)], "host string, bad int")
    found = url_reputation.judge(pages, outcomes, [("allow", "org", "/"), ("block", "example.org", "/es/")]).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("x.org", "/a", "org/", "allow"), ("bad.net", "/1", None, "block"),
        ("good.net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
    ]


def test_hosts_without_labels_are_judged_by_what_is_above_them(spark):
    urls = ["http://new.bad.net/", "http://new.good.net/", "http://other.zip/", "http://other.org/", "http://other.new/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = {"a.bad.net": 1, "b.bad.net": 1, "a.good.net": 0, "b.good.net": 0, "x.zip": 1, "y.zip": 1, "x.org": 0, "y.org": 0}
    outcomes = spark.createDataFrame([(host, bad) for host, bad in labelled.items() for _ in range(60)], "host string, bad int")
    found = url_reputation.judge(pages, outcomes, []).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "allow", "block", "allow", "allow"]
    assert found[0].bad_share > 0.9 and found[4].bad_share is None


def test_hosts_of_one_domain_are_not_gathered_in_one_task(spark):
    outcomes = spark.createDataFrame([(f"h{i % 40}.{'ab'[i % 2]}.net", int(i % 7 < 3)) for i in range(900)], "host string, bad int")
    levels = url_reputation.reputations(outcomes)
    for level in levels.values():
        assert "Window" not in level._jdf.queryExecution().toString()
    assert [levels[name].count() for name in ("host", "domain", "suffix")] == [40, 2, 1]


TEXTS = [None, "", "  ", "aaaaaaa aaaaaa", "Hello<|endoftext|>World", "İstanbul ΣΑΣ éclair a\x1cb", "don't I'LL '''s 12345 x²", "你好 😀😀", "ab" * 3000, "Hello, World."]


def test_encoding_matches_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for r in bpe.encode(frame(spark, enumerate(TEXTS))).collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_return_what_was_written(spark, tmp_path):
    path, expected = str(tmp_path / "ids"), {r.doc_id: r.token_ids for r in bpe.encode(frame(spark, enumerate(TEXTS))).collect()}
    token_files.write_token_files(frame(spark, reversed(list(enumerate(TEXTS)))), path)
    found = {r.doc_id: (r.start, r.token_ids) for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for i in range(len(TEXTS)):
        assert found[i] == (start, [*expected[i], 1])
        start += len(expected[i]) + 1


def test_damaged_blocks_are_noticed():
    blocks, checks = token_files.pack_page(np.arange(5000) % 700, 49408)
    with pytest.raises(ValueError):
        token_files.unpack_page([blocks[0][:40] + b"\0\0\0\0" + blocks[0][44:], *blocks[1:]], checks, 5000, 49408)


def test_pages_take_little_more_than_the_entropy_of_their_ids():
    ids = (np.random.default_rng(1).integers(0, 512, 200_000) * 90).astype(np.int32)
    blocks, checks = token_files.pack_page(ids, 49408)
    assert 8 * sum(map(len, blocks)) < 9.5 * len(ids)  # 9 bits each
    assert (token_files.unpack_page(blocks, checks, len(ids), 49408) == ids).all()


def test_damaged_shares_are_noticed():
    blocks, checks = token_files.pack_page(np.arange(5000) % 700, 49408)
    with pytest.raises(ValueError):
        token_files.unpack_page([*blocks[:-1], blocks[-1][:-1] + b"?"], checks, 5000, 49408)


def test_remembered_runs_encode_as_whole_texts_do():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        rules = file.read()
    # Made up for the test: final marks, control characters, names of special tokens.
    texts = ["One, two. Three,four ...", "a\0b \0 c", "q \x1c!\x1d! z", None, "  lead  trail \n", "\u0130, x\u0301. I\u0307.", "a<|endoftext|>b, <|endoftext|>."]
    expected = [Tokenizer.from_str(rules).encode(t or "", add_special_tokens=False).ids for t in texts]
    memory, _ = token_files._library_memory(rules)
    for part in (slice(0, 1), slice(1, None), slice(0, None)):
        ids, sizes = memory.texts(pa.array(texts[part], pa.string()))
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == expected[part]


def test_personal_data_is_found_and_masked(spark):
    # The addresses and numbers are made up for the test.
    text = "a b.c@mail.example.com x 10.0.0.255 y 4111 1111 1111 1111 z +1 (555) 010-9999 q 1.2.3.400 4111111111111112"
    rows = frame(spark, [(0, text), (1, None), (2, ""), (3, "no data here")])
    tagger = pii.Tagger()
    found = {r.doc_id: r for r in pii.annotate(rows, tagger).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in found[0].base] == [
        ("email", "b.c@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert not found[1].base and not found[2].spans and not found[3].spans
    masked = {r.doc_id: r.text for r in pii.mask(rows, tagger).collect()}
    assert masked[0].startswith("a <email> x <ip> y <card> z <phone> q") and masked[1] is None and masked[3] == "no data here"


def test_many_zeros_in_a_number(spark):
    text = "1.2.3." + "0" * 5000 + "1"
    assert pii.pattern_spans(text) == [(0, len(text), "ip")]


def test_trained_tagger_finds_respelled_values(spark):
    rng = random.Random(8)
    # The addresses are made up for the test.
    rows = [(i, f"{prose(rng, 12).replace('w', 'word ').translate({ord(str(d)): 'abcdefghij'[d] for d in range(10)})} reach {rng.choice('abcdef')}{rng.choice('xyz')}.{rng.choice('klm')}@mail{rng.choice('pqr')}.example.com today") for i in range(300)]
    tagger = pii.train(frame(spark, rows))
    new = "please reach bo.k (at) mailq.example.com or bo.k @ mailq.example.com today or later"
    assert any(kind == "email" for _, _, kind in pii.model_spans([new], tagger)[0])


def test_tagger_learns_and_its_gradient_is_right():
    rng, tagger = np.random.default_rng(0), pii.Tagger()
    x, y = rng.integers(0, pii.CLASSES, (3, 9)), rng.integers(0, pii.TAGS, (3, 9))
    loss, slopes = tagger.gradient(x, y)
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        tagger.p[name][at] += 1e-5
        assert (tagger.gradient(x, y)[0] - loss) / 1e-5 == pytest.approx(slope[at], rel=1e-2)
        tagger.p[name][at] -= 1e-5


def test_disguised_words_are_restored_and_scored(spark):
    rng = random.Random(5)
    # Mild made-up insults stand for toxic text.
    texts = [(prose(rng, 60).replace("w", "word") + (" grumblehead, word3 grumblehead" if i % 2 else ""), i % 2) for i in range(200)]
    labels = spark.createDataFrame([(i, bad) for i, (_, bad) in enumerate(texts)] + [(999, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(frame(spark, [(i, text) for i, (text, _) in enumerate(texts)] + [(999, None)]), labels)
    cases = ["word1 grumblehead grumblehead", "gr0mbl3head g r u m b l e h e a d grumbleheaaaad", "word5 word7", None, ""]
    found = {r.doc_id: r.predicted for r in toxicity.score(frame(spark, enumerate(cases)), model).collect()}
    assert found == {0: 1, 1: 1, 2: 0, 3: 0, 4: 0}
    assert {r.doc_id for r in toxicity.reject(frame(spark, enumerate(cases)), model).collect()} == {2, 3, 4}


def test_components_follow_long_chains(spark):
    from bridgelens.llm.tables import components

    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 90)], "a long, b long")
    found = {r.id: r.root for r in components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}


def test_copies_count_once_in_a_sample(spark):
    from bridgelens.llm.tables import bounded_sample

    rows = frame(spark, [(i, f"text {i % 20}") for i in range(10_000)])
    assert sorted(r.text for r in bounded_sample(rows, 100, "text").collect()) == sorted(f"text {i}" for i in range(20))


def test_words_are_weighed_alike_together_and_alone():
    letters = toxicity.LetterModel(dict(toxicity.triples({"grumblehead": 5, "plain,": 3, "ГУЛ": 2, "x1": 9})))
    assert letters.three["  g"] == 5 and letters.three["in "] == 3 and len(letters.three) == 18
    model = toxicity.Model(letters, {"^ill$": 1.5, "^grum": 2.5, "ehead": 3.0, "^ab$": 0.7}, toxicity.np.zeros(5))
    words = {"grumblehead", "Grumble,", "ill", "ILL.", "illness", "ab", "gr0mblehead", "heaaad", "ahead", "ΣΣΣ", "İab", "x", "...", "7"}
    assert model.weighted(words) == {w: model.weight(w) for w in words if model.weight(w) > 0}
    assert model.weight("ill") == 1.5 and model.weight("ahead") == 0


def test_letters_of_many_words_are_counted_in_little_memory():
    rng = random.Random(1)
    words = {"".join(rng.choices("abcdefghij", k=9)): 1 for _ in range(100_000)}
    tracemalloc.start()
    found = Counter()
    for letters, times in toxicity.triples(words):
        found[letters] += times
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == Counter(padded[i : i + 3] for padded in (f"  {w} " for w in words) for i in range(len(padded) - 2))
    assert peak < 20_000_000


def test_freed_memory_does_not_stay_with_arrow(monkeypatch):
    from bridgelens.llm import tables

    class Pool:
        released = 0

        def release_unused(self):
            self.released += 1

    pool = Pool()
    monkeypatch.setattr(tables.pa, "default_memory_pool", lambda: pool)
    batches = [pa.RecordBatch.from_pydict({"a": [i]}) for i in range(3)]
    assert list(tables.frugal(lambda found: (b for b in found))(iter(batches))) == batches
    assert pool.released == 4


def test_frequent_words_are_encoded_once_when_memory_is_full(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 100)
    encoded = Counter()

    def encode(runs):
        encoded.update(runs)
        return np.array([int(r[1:]) for r in runs], np.int32), np.ones(len(runs), np.int64)

    memory = bpe.Memory(encode)
    for first in range(1000, 3000, 50):
        words = [f"w{i}" for i in [*range(20), *range(first, first + 50), *range(20)]]
        ids, sizes = memory.texts(pa.array([" ".join(words), None]))
        assert ids.tolist() == [int(w[1:]) for w in words] and sizes.tolist() == [len(words), 0]
    assert set(encoded.values()) == {1} and len(memory.place) <= 150
