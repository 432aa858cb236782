"""Prefix tries against one built in plain Python.  All chat turns are made up."""

import hashlib
import random

import pytest

from cashcast.llm.prefix_trie import SpillingQueue, build_trie


def plain_trie(convs):
    """Rows of the trie for a dictionary of id to list of (role, text)."""
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        words = len(node[-1][1].encode().split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in below)
    out = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(c for c in own if len(convs[c]) == len(node)))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(own), len(node), parent, len(own), len(children.get(node, [])), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_queue_keeps_order_when_it_spills():
    rng = random.Random(1)
    queue, waiting, out = SpillingQueue(5), [], []
    for step in range(400):
        if waiting and rng.random() < 0.45:
            out.append(queue.pop())
            assert out[-1] == min(waiting)
            waiting.remove(out[-1])
        else:
            waiting.append((rng.randrange(50), step))
            queue.push(waiting[-1])
    while queue.peek():
        out.append(queue.pop())
    assert len(out) == len(set(out)) and queue.peek() is None and out[-len(waiting) :] == sorted(waiting)


@pytest.mark.parametrize("shard_members", [1000, 3])
def test_trie_matches_plain_version(spark, shard_members):
    rng = random.Random(2)
    convs = {c: [(rng.choice(["user", "tool"]), rng.choice(["Hi", " yes\tno ", ""])) for _ in range(rng.randrange(6))] for c in range(0, 240, 2)}
    convs |= {c: [("user", "the same question")] * 3 for c in range(1, 200, 2)}  # a conversation that many share
    convs[-7] = [("user", "x")]
    rows = [(c, None if i == 0 else i, r or None, t or None, 1, 2, 3) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", 1, 2, 3)], "conv_id long, turn long, role string, text string, node int, n int, words int")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    assert sorted(map(tuple, build_trie(turns, ids, shard_members).collect()), key=str) == plain_trie(convs)


def test_trie_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert build_trie(turns).count() == 0
    only = build_trie(turns, spark.createDataFrame([(3,), (2,)], "conv_id long")).collect()
    assert list(map(tuple, only)) == plain_trie({2: [], 3: []})
