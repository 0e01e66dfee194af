from collections import Counter
from itertools import combinations

import numpy as np
import xxhash

from orchard.llm import simhash
from orchard.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected(rows):
    prints = np.array([plain_fingerprint(text) for _, text, _ in rows], np.uint64)
    group = np.arange(len(rows))
    for a, b in combinations(range(len(rows)), 2):
        if int(prints[a] ^ prints[b]).bit_count() <= 3:
            group[group == group[b]] = group[a]
    smallest = {}
    for (i, *_), g in zip(rows, group):
        if i is not None:
            smallest[g] = min(i, smallest.get(g, i))
    return Counter((i, f"{p:016x}", smallest.get(g)) for (i, *_), p, g in zip(rows, prints, group))


def test_any_three_bits_leave_a_mask():
    for seed in (0, 1):
        masks = simhash.covering_masks(3, seed)
        for bits in combinations(range(64), 3):
            assert any(not mask & sum(1 << b for b in bits) for mask in masks)


def test_sign_bit_counts_as_one_bit():
    for low, linked in ((0, True), (1, True), (3, True), (7, False), (1 << 62, True), (-1 << 62 & (1 << 63) - 1, True)):
        pair = np.array([5, 5 ^ low ^ -(1 << 63)], np.int64)
        assert bool(simhash.spanning_links(pair, 3)) == linked


def near_copies(rows):
    """Copies of a document, each with one word more changed than the last."""
    words = max((text for _, text, _ in rows[:120]), key=len).split()
    return [(1000 + k, " ".join([*("w%d" % j for j in range(k)), *words[k:]]), None) for k in range(12)]


def test_groups_match_brute_force(spark, odd_documents, monkeypatch):
    rows = odd_documents[0] + near_copies(odd_documents[0])
    docs = spark.createDataFrame(rows, "doc_id long, text string, version string").repartition(4)
    for size in (simhash.BUCKET_SIZE, 2):
        monkeypatch.setattr(simhash, "BUCKET_SIZE", size)
        groups = simhash.near_duplicate_groups(docs)
        assert Counter(tuple(r)[:3] for r in groups.collect()) == expected(rows)
    kept = simhash.one_of_each_group(docs, groups)
    assert kept.columns == docs.columns
    assert kept.count() == groups.select("component").distinct().count()


def test_chain_is_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_no_documents(no_documents):
    assert simhash.near_duplicate_groups(no_documents).count() == 0
