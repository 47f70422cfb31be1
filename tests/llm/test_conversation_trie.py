"""The conversation trie against one built with Python dictionaries."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from fairsketch.llm import conversation_trie as trie

# Conversations made up for these tests: shared beginnings, copies, a chain, ties and nulls.
CHATS = {
    1: [("user", "hi"), ("bot", "hello"), ("user", "bye")],
    2: [("user", "hi"), ("bot", "hello"), ("user", "more")],
    3: [("user", "hi"), ("bot", "hello")],
    4: [("user", "hi"), ("bot", "hello"), ("user", "bye")],
    10: [("user", "hib"), ("ot", "hello")],
    11: [("", "")],
    12: [("", ""), ("", "")],
    13: [],
    20: [("user", "turn %d" % i) for i in range(300)],
    21: [("user", "turn %d" % i) for i in range(290)] + [("bot", "stop")],
    **{100 + i: [("user", "hi"), ("bot", "answer %d" % (i % 40))] for i in range(200)},
}


def by_hand(chats):
    members, below = defaultdict(list), defaultdict(list)
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in below[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[x] for x in below[node])
    return {
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(below[n]), leaves[n], saved[n],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if len(chats[c]) == len(n)).encode()).hexdigest())
        for n, m in members.items()
    }


def built(turns, conversations=None):
    nodes, ends = trie.conversation_trie(turns, conversations)
    digests = trie.joined_digests(ends, ["depth", "p", "q"], "conv_id")
    rows = nodes.join(digests, ["depth", "p", "q"], "left").drop("depth_", "p", "q").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "sha256"
    ).collect()
    none = hashlib.sha256(b"").hexdigest()
    found = {(*r[:7], r[7] or none) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize(("last", "bits"), [(1 << 14, 16), (20, 3)])
def test_trie_equals_one_built_by_hand(spark, monkeypatch, last, bits):
    monkeypatch.setattr(trie, "LAST", last)
    monkeypatch.setattr(trie, "BLOCK_BITS", bits)
    monkeypatch.setattr(trie, "CHUNK_BITS", bits)
    rows = [(c, i, r, t, "clash") for c, turns in CHATS.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string").repartition(6)
    everyone = spark.createDataFrame([(c,) for c in CHATS], "conv_id long")
    assert built(turns, everyone) == by_hand(CHATS)


def test_odd_turns(spark):
    rows = [(1, None, "a", "first"), (1, 0, None, "x"), (1, 5, "b", None), (2, 0, "a", "first"), (2, 1, "", "x"), (None, 0, "a", "lost"),
            (3, 7, "a", "tie"), (3, 7, "a", "tie")]
    chats = {1: [("a", "first"), ("", "x"), ("b", "")], 2: [("a", "first"), ("", "x")], 3: [("a", "tie"), ("a", "tie")]}
    assert built(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")) == by_hand(chats)


def test_no_conversations(spark):
    nodes, ends = trie.conversation_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert nodes.count() == ends.count() == 0
