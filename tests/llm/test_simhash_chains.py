"""SimHash groups against a plain comparison of all pairs.  All texts and fingerprints are made up."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cashcast.llm import simhash_chains
from cashcast.llm.simhash_chains import close_fingerprints, fingerprint, near_duplicates
from cashcast.llm.workspace import Workspace


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id that links lead to, for a dictionary of id to fingerprint."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if root[a] > root[b] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a], changed = root[b], True
    return root


def test_long_texts_are_read_in_parts(monkeypatch):
    monkeypatch.setattr(simhash_chains, "_READ_BYTES", 7)
    rng = random.Random(1)
    for n in range(60):
        text = "".join(rng.choices("aB é\n\t\x1f", k=n))
        assert fingerprint(memoryview(text.encode())) == plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    texts = ["", None, " \n", "one", "One  ", "two words", "a b c"]
    base = ["".join(rng.choices("abcdef", k=5)) for _ in range(400)]
    for i in range(60):
        words = list(base)
        words[rng.randrange(400)] = f"new{i % 20}"
        texts.append(" ".join(words))
    texts += [" ".join(rng.choices(base, k=30)) for _ in range(20)]
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts, 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string, first int, n int")
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == plain_groups(prints)
    assert len(set(plain_groups(prints).values())) < len(rows) - 20
    # The fingerprint of one shingle is the hash that Spark's own function gives.
    assert int(got[13]["fingerprint"], 16) == spark.range(1).select(F.xxhash64(F.lit("one"))).first()[0] % (1 << 64)
    assert near_duplicates(docs.limit(0)).count() == 0
    lost = near_duplicates(spark.createDataFrame([(None, "a"), (None, "b"), (5, "a"), (5, "a")], "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["component_id"]) for r in lost if r["component_id"]) == [("5", 5), ("5", 5), ("None", 5)]


@pytest.mark.parametrize("crowded", [20_000, 8])
def test_links_reach_every_close_fingerprint(spark, crowded):
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 1 << 63, 60, np.uint64)
    # Chains of close fingerprints, and a crowd that agrees in most bits.
    values = {int(s) for s in seeds}
    for s in seeds:
        for _ in range(5):
            s ^= np.uint64(1) << np.uint64(rng.integers(64))
            s ^= np.uint64(1) << np.uint64(rng.integers(64))
            values.add(int(s))
    values |= {int(seeds[0]) ^ (int(v) << 5) for v in rng.integers(0, 1 << 11, 200)}
    prints = dict(enumerate(sorted(values)))
    table = spark.createDataFrame([(v - (v >> 63 << 64), i) for i, v in prints.items()], "print long, first long")
    links = close_fingerprints(table, Workspace(spark, "links"), crowded).collect()
    root = {i: i for i in prints}
    for _ in range(len(prints)):
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    assert root == plain_groups(prints)
