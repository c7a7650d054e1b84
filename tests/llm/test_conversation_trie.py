import hashlib
import random
import re

import numpy as np
import pytest

from ledgerguard.llm import conversation_trie
from ledgerguard.llm.conversation_trie import build_trie, find_close, gather_turns


def plain_trie(chats):
    """The nodes by definition, from {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        children = [n for n in subtree if len(n) == len(node) + 1]
        leaves = [n for n in subtree if not any(m[: len(n)] == n and len(m) > len(n) for m in subtree)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^ \t-\r]+", n[-1][1])) for n in subtree if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def test_parentheses_find_their_partners():
    rng = random.Random(3)
    marks, height = [], 0
    while len(marks) < 30_000 or height:
        up = height == 0 or (len(marks) < 30_000 and rng.random() < 0.5 + 0.3 * (len(marks) % 4000 < 900))
        height += 1 if up else -1
        marks.append(up)
    stack, partner = [], {}
    for i, up in enumerate(marks):
        if up:
            stack.append(i)
        else:
            partner[stack.pop()] = i
    opens = np.flatnonzero(marks)
    assert find_close(np.cumsum(np.where(marks, 1, -1)), opens).tolist() == [partner[i] for i in opens.tolist()]


@pytest.mark.parametrize("shard_nodes", [1, 40, conversation_trie.SHARD_NODES])
def test_trie_equals_the_definition(spark, monkeypatch, shard_nodes):
    monkeypatch.setattr(conversation_trie, "GATHER", 16)
    rng = random.Random(7)
    turns = [("user", "hello  there"), ("assistant", "a b\tc"), ("user", ""), ("userhello", ""), ("user", "é e x")]
    chats = {i: [rng.choice(turns) for _ in range(rng.choice([0, 1, 2, 3, 3, 9]))] for i in range(120)}
    chats |= {i: turns[:3] for i in range(120, 200)}  # many copies of one conversation
    rows = [(c, [dict(zip(("role", "text"), t)) for t in ts], "x") for c, ts in chats.items()]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>, depth string").repartition(3)
    got = sorted((tuple(r) for r in build_trie(df, shard_nodes).collect()), key=lambda r: r[:2])
    assert got == plain_trie(chats)


def test_odd_turns(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (1, 2, "user", "b"), (None, 1, "user", "x"), (2, 0, "", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(turns).collect()}
    assert chats == {1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")]}
    got = sorted((tuple(r) for r in build_trie(gather_turns(turns)).collect()), key=lambda r: r[:2])
    assert got == plain_trie(chats)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert build_trie(gather_turns(none)).collect() == []
