"""The prefix tree against plain Python, on made-up conversations."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from sextant.llm.prefix_tree import prefix_tree

TURNS = "conv_id long, turn long, role string, text string, depth string"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
           "ends_sha256")


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = collections.defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = collections.defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (
            (len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return {(ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]),
             leaves[node], saved[node],
             hashlib.sha256(",".join(str(i) for i in ids if len(conversations[i]) == len(node)).encode())
             .hexdigest()) for node, ids in members.items()}


def tree_of(spark, conversations, parts=None):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_tree(spark.createDataFrame(rows, TURNS), ids, parts)
    assert got.columns == list(COLUMNS)
    return got.collect()


@pytest.mark.parametrize("parts", [None, 50])
def test_random_conversations(spark, parts):
    rng = random.Random(5)
    made = {c: [(rng.choice("ua"), rng.choice(["", "é", "hello"])) for _ in range(rng.choice([0, 1, 3, 6]))]
            for c in rng.sample(range(-50, 200_000), 300)}
    made[7] = made[8] = [("u", str(i % 3)) for i in range(150)]
    made[9] = made[7][:70] + [("a", "other")]
    got = tree_of(spark, made, parts)
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == plain_tree(made)


def test_nulls_and_ties(spark):
    rows = [(1, 2, "a", "b", None), (1, None, None, None, None), (1, 2, "a", "a", None), (None, 1, "u", "x", None)]
    ids = spark.createDataFrame([(1,), (1,), (None,)], "conv_id long")
    got = {tuple(r) for r in prefix_tree(spark.createDataFrame(rows, TURNS), ids).collect()}
    assert got == plain_tree({1: [("", ""), ("a", "a"), ("a", "b")]})


def test_no_turns_and_no_conversations(spark):
    turns, ids = spark.createDataFrame([], TURNS), spark.createDataFrame([(4,), (3,)], "conv_id long")
    assert {tuple(r) for r in prefix_tree(turns, ids).collect()} == plain_tree({3: [], 4: []})
    assert prefix_tree(turns, ids.limit(0)).collect() == []
