"""The trie of conversations against a plain dictionary of prefixes. All turns are made up for these tests."""

import hashlib
import random

import pytest

from kpiforge.llm import prefix_trie


def plain_trie(talks):
    """Every prefix's node from its definition, for {conversation: [(role, text), ...]}."""
    nodes = {}
    for conversation, turns in talks.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conversation)
    rows = set()
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        childless = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        ends = sorted(c for c in members if len(talks[c]) == len(path))
        rows.add((
            min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
            sum(len(p) == len(path) + 1 for p in below), len(childless),
            sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


def table(spark, talks):
    rows = [(c, t, role, text, "kept") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")


@pytest.mark.parametrize("texts", [["a", "bé", ""], [f"text {i}" * (i + 1) for i in range(40)]])
def test_every_node_agrees_with_its_definition(spark, texts):
    rng = random.Random(len(texts))
    talks = {c: [(rng.choice("ua"), rng.choice(texts)) for _ in range(rng.randrange(7))] for c in range(300)}
    for c in range(300, 500):  # many copies of one conversation, and many with one long beginning
        talks[c] = talks[299] + [("a", "common")] * 20 + ([("u", str(c))] if c % 3 else [])
    members = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = prefix_trie.conversation_trie(table(spark, talks), members).collect()
    assert len(found) == len({(r["conv_id"], r["depth"]) for r in found})
    assert {tuple(r) for r in found} == plain_trie(talks)


def test_odd_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, None, None), (1, 1, "u", "x"), (1, 1, "u", "x"), (2, 0, "", ""), (None, 0, "u", "no conversation")]
    found = {tuple(r) for r in prefix_trie.conversation_trie(spark.createDataFrame(rows, schema)).collect()}
    assert found == plain_trie({1: [("", ""), ("u", "x"), ("u", "x")], 2: [("", "")]})
    assert prefix_trie.conversation_trie(spark.createDataFrame([], schema)).count() == 0
    alone = prefix_trie.conversation_trie(spark.createDataFrame([], schema), spark.createDataFrame([(7,)], "conv_id long"))
    assert {tuple(r) for r in alone.collect()} == plain_trie({7: []})


def test_tree_is_shallow_when_medians_come_first():
    tree, waiting = prefix_trie.TernaryTree(), [(0, 1023)]
    while waiting:
        low, high = waiting.pop()
        if low < high:
            middle = (low + high) // 2
            tree.insert([middle], [1], 1, middle, middle)
            waiting += [(low, middle), (middle + 1, high)]
    height = lambda node: 0 if node < 0 else 1 + max(height(tree.low[node]), height(tree.high[node]))
    assert height(tree.same[0]) == 10
