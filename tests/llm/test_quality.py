"""The quality model on held-out texts, and its trees against an exhaustive search."""

import random

import numpy as np

from bridgelens.llm import quality

WORDS = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(500)]


def text(rng, good):
    words = rng.choices(WORDS, k=rng.randrange(20, 200))
    if good:
        return ". ".join(" ".join(words[i : i + 9]).capitalize() for i in range(0, len(words), 9)) + "."
    return rng.choice([" | ".join(words), " ".join(w + "$$$" for w in words), " ".join(words).upper() + "!!", " ".join(w for w in words[:20] for _ in range(3))])


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(1)
    learn = [(i, text(rng, i % 4 > 0), int(i % 4 > 0)) for i in range(1200)]
    rows = quality.describe(spark.createDataFrame([(i, t) for i, t, _ in learn], "doc_id long, text string"))
    labels = spark.createDataFrame([(i, y) for i, _, y in learn] + [(5000, None), (5001, 1)], "doc_id long, quality int")
    model = quality.train(rows.join(labels, "doc_id"))
    cases = [(i, text(rng, i % 2), 0, "x") for i in range(300)] + [(1000, None, 0, "x"), (1001, "", 0, "x"), (1002, "Word. " * 300_000, 0, "x"), (1002, "Word. " * 300_000, 0, "x")]
    new = spark.createDataFrame(cases, "doc_id long, text string, features int, id string")
    found = quality.score(quality.describe(new), model).collect()
    assert len(found) == len(cases) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    assert sum(r.predicted == r.doc_id % 2 for r in found if r.doc_id < 300) >= 294
    odd = {r.doc_id: r.score for r in found if r.doc_id >= 1000}
    assert odd[1000] == odd[1001]


def test_without_labels_every_text_scores_one_half(spark):
    rows = quality.describe(spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string"))
    model = quality.train(rows.selectExpr("features", "cast(null as int) quality"))
    assert {r.score for r in quality.score(rows, model).collect()} == {0.5}


def test_first_cut_of_a_tree_is_the_best_one():
    rng = np.random.default_rng(2)
    slope, weight = rng.standard_normal((8, 8)), rng.random((8, 8))

    def gain(cells):
        return slope[cells].sum() ** 2 / (weight[cells].sum() + quality.STEADY)

    rows, columns = np.indices((8, 8))
    best = max(gain(side < at) + gain(side >= at) for side in (rows, columns) for at in range(1, 8)) - gain(rows >= 0)
    assert np.isclose(quality.tree(slope, weight, 1)[1], best)
    assert len(np.unique(quality.tree(slope, weight, 2)[0])) <= 4


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(3)
    x = rng.random((6000, len(quality.FEATURES)))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x[:5000], y[:5000])
    assert ((model.score(x[5000:]) > 0.5) == y[5000:]).mean() > 0.95
