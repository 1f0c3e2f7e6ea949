"""The conversation tree against all prefixes listed in plain Python, on chat turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from kestrel.llm import conversation_tree
from kestrel.llm.conversation_tree import gather_turns, prefix_tree

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, path string"


def _expected(conversations):
    members, children, sums = defaultdict(list), defaultdict(set), {}
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    rows = []
    for node in sorted(members, key=len, reverse=True):
        own = children[node]
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        sums[node] = sum(sums[c][0] for c in own) or 1, sum(sums[c][1] for c in own) + saved
        ends = ",".join(str(c) for c, turns in sorted(conversations) if turns == node)
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(own),
                     *sums[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _random_conversations():
    rnd = random.Random(3)
    turn = [("user", "a b"), ("user", "a  b"), ("bot", "a b"), ("", "c"), ("user", "")]
    found = [(i, tuple(rnd.choices(turn, k=rnd.choice([0, 1, 2, 3, 6])))) for i in range(150)]
    found += [(i, (turn[0],)) for i in range(200, 290)]  # a large group of copies
    return found + [(300 + i, tuple(turn[:2] * 30)[:n]) for i, n in enumerate((60, 60, 59, 7))]


@pytest.mark.parametrize("batch,last_rows", [(10_000, 10_000), (7, 20), (50, 60)])
def test_tree_equals_all_prefixes(spark, monkeypatch, batch, last_rows):
    monkeypatch.setattr(conversation_tree, "LAST_ROWS", last_rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        rows = [(c, list(turns), "x") for c, turns in _random_conversations()]
        got = prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got), key=str) == _expected(_random_conversations())


def test_turns_in_order_and_missing_ones(spark):
    rows = [(1, 2, "u", "b"), (1, None, None, "a"), (1, 10, "u", None), (1, 2, "u", "b"), (2, 0, "b", "y"), (2, 0, "a", "z"), (None, 0, "u", "x")]
    got = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("conv_id").collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in got] == [
        (1, [("", "a"), ("u", "b"), ("u", "b"), ("u", "")]), (2, [("a", "z"), ("b", "y")])]


def test_no_conversations_and_none_with_turns(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
    got = prefix_tree(spark.createDataFrame([(4, [], "x"), (3, None, "x")], SCHEMA)).collect()
    assert [tuple(r)[:7] for r in got] == [(3, 0, None, 2, 0, 1, 0)]
    assert got[0].ends_sha256 == hashlib.sha256(b"3,4").hexdigest()
