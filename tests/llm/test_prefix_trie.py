"""The prefix trie against a plain search; the chat turns are made up for the test."""

import hashlib
import random
import re

import numpy as np
import pytest

from milpa.llm.prefix_trie import SlotTable, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def expected(talks):
    """``talks`` are the turns, (role, text), of each conversation."""
    members = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in sorted(ids) if len(talks[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                     sum(n[:-1] == node for n in members if n), sum(n not in inner for n in below), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(frame):
    return sorted(map(tuple, frame.select(*COLUMNS).collect()), key=str)


@pytest.mark.parametrize("shard_turns", [1, 40, 1 << 15])
def test_equals_a_plain_search(spark, shard_turns):
    random.seed(4)
    said = [("user", "hi there"), ("user", "hi  there\n"), ("assistant", ""), ("", "hi there"), ("use", "rhi there"), ("user", "é b c")]
    talks = {conv: random.choices(said, k=random.randrange(5)) for conv in random.sample(range(-50, 9000), 150)}
    talks |= {conv: talks[conv] for conv in talks} | {9000 + i: said[:3] for i in range(60)} | {9999: said * 9}
    turns = [(conv, i, role or None, text or None) for conv, turns in talks.items() for i, (role, text) in enumerate(turns)]
    turns += [(None, 0, "user", "nobody's"), (123456, 0, "user", "not listed")]
    frame = spark.createDataFrame(random.sample(turns, len(turns)), TURNS).selectExpr("*", "'clash' node", "1 depth")
    listed = spark.createDataFrame([(c,) for c in [*talks, None, 9999]], "conv_id long")
    assert found(prefix_trie(frame, listed, shard_turns)) == expected(talks)


def test_missing_numbers_repeated_turns_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, 5, "user", "b"), (1, None, "user", "a"), (1, 5, "user", "b"), (2, 0, "user", "a")], TURNS)
    talks = {1: [("user", "a"), ("user", "b"), ("user", "b")], 2: [("user", "a")]}
    assert found(prefix_trie(frame, frame)) == expected(talks)
    assert prefix_trie(frame.limit(0), frame.limit(0)).count() == 0
    assert found(prefix_trie(frame.limit(0), frame)) == expected({1: [], 2: []})


def test_slots_are_minimal_and_verified():
    digests = np.frombuffer(np.random.default_rng(1).bytes(16 * 5000), [("high", "<u8"), ("low", "<u8")])
    table = SlotTable(digests[:4000])
    assert sorted(table.find(digests[:4000])) == list(range(4000))
    assert (table.find(digests[4000:]) == -1).all()
