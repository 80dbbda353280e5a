"""The tree of conversations against one that a plain loop builds."""

import hashlib
import random
from collections import defaultdict

import pytest

from bridgelens.llm.conversation_tree import id_list_digests, prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth int"  # two columns that clash with inner names


def plain_tree(conversations):
    """Rows of the tree and the conversations that end at each node."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(list)
    for n in members:
        if n:
            children[n[:-1]].append(n)
    leaves, saved = {}, {}
    for n in sorted(members, key=len, reverse=True):
        leaves[n] = sum(leaves[c] for c in children[n]) if children[n] else 1
        own = (len(members[n]) - 1) * len(n[-1][1].split()) if n else 0
        saved[n] = own + sum(saved[c] for c in children[n])
    rows = {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n]) for n, m in members.items()}
    return rows, {(min(members[n]), len(n), c) for n, own in ends.items() for c in own}


# The turns are made up for the test.
def made_up(case):
    rng = random.Random(case)
    if case == "bushy":
        return {c: [(rng.choice("ab"), rng.choice(["x", "y z", ""])) for _ in range(rng.randrange(6))] for c in range(300)}
    if case == "one long branch":
        return {c: [("a", f"turn {i}") for i in range(c * 7 % 90)] for c in range(40)}
    if case == "copies":
        return {c: [("a", "same words here")] * (3 if c % 3 else 5) for c in range(200)}
    return {7: []}


@pytest.mark.parametrize("case", ["bushy", "one long branch", "copies", "no turns"])
def test_tree_matches_a_plain_loop(spark, case):
    conversations = made_up(case)
    rows = [(c, i, role or None, text or None, "x", 9) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    everyone = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    tree, ends = prefix_tree(spark.createDataFrame(rows, SCHEMA), everyone)
    expected, expected_ends = plain_tree(conversations)
    found = [tuple(r) for r in tree.collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert {tuple(r) for r in ends.collect()} == expected_ends


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, "a", "first", "", 0), (1, 0, "b", "tie", "", 0), (1, 0, "a", "tie", "", 0), (1, 0, "a", "tie", "", 0), (None, 1, "a", "lost", "", 0)]
    tree, _ = prefix_tree(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in tree.collect()} == plain_tree({1: [("a", "first"), ("a", "tie"), ("a", "tie"), ("b", "tie")]})[0]
    tree, ends = prefix_tree(spark.createDataFrame([], SCHEMA))
    assert tree.count() == ends.count() == 0


def test_digests_of_long_id_lists(spark):
    ids = {1: range(0, 30_000, 3), 2: [5], 3: range(4090, 4100)}
    rows = spark.createDataFrame([(g, i) for g, own in ids.items() for i in own] + [(2, 5)], "g long, i long")
    found = {r.g: r.sha256 for r in id_list_digests(rows, ["g"], "i").collect()}
    assert found == {g: hashlib.sha256(",".join(map(str, own)).encode()).hexdigest() for g, own in ids.items()}
