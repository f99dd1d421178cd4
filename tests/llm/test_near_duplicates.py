"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from bazaarflow.llm import near_duplicates as nd


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    """doc_id to the smallest id reachable, by comparing every pair."""
    name = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and name[b] < name[a]:
                    name[a] = name[b]
                    changed = True
    return name


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_bit_sliced_pairs_equal_plain_distances(distance):
    rng = np.random.default_rng(distance)
    base = rng.integers(0, 2**63, 12, np.uint64)
    flips = (rng.random((300, 64)) < 0.04).astype(np.uint64) << np.arange(64, dtype=np.uint64)
    prints = rng.choice(base, 300) ^ np.bitwise_or.reduce(flips, axis=1)
    cuts = [0, 1, 70, 71, 200, 300]
    ends = np.concatenate([np.full(b - a, b) for a, b in zip(cuts, cuts[1:])])
    found = [(int(i), int(j)) for x, y in nd.close_pairs(prints, ends, distance) for i, j in zip(x, y)]
    want = [
        (i, j)
        for i in range(300)
        for j in range(i + 1, int(ends[i]))
        if (int(prints[i]) ^ int(prints[j])).bit_count() <= distance
    ]
    assert sorted(found) == want and len(want) > 5


@pytest.mark.parametrize("rows", [10, 10**7, 10**10])
def test_masks_cover_every_pair_within_the_distance(rows):
    masks = nd.block_masks(rows, 4)
    rnd = random.Random(rows)
    for _ in range(2000):
        differing = sum(1 << b for b in rnd.sample(range(64), 4))
        assert any(not differing & m for m in masks)


def made_up_texts():
    """Texts invented for the test: families of small edits, copies, NULL, empty and very short ones."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(2, 7)))
    texts = {}
    for family in range(25):
        base = [word() for _ in range(rnd.choice([3, 40, 150, 400]))]
        for _ in range(rnd.randint(1, 6)):
            edited = list(base)
            for _ in range(rnd.randint(0, 3)):
                edited[rnd.randrange(len(edited))] = word()
            texts[len(texts) * 7 + 3] = " ".join(edited)
    texts |= {1000: None, 1001: "", 1002: "  ", 1003: "One", 1004: "oNE", 1005: "long " * 70_000}
    return texts


def test_groups_equal_brute_force(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs = docs.withColumn("fingerprint", F.lit("another column of that name")).repartition(5)
    rows = nd.near_duplicate_groups(docs).collect()
    prints = {d: plain_fingerprint(t) for d, t in texts.items()}
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    want = plain_groups(prints, 4)
    assert {r.doc_id: r.component_id for r in rows} == want
    assert len(set(want.values())) < len(want) - 10
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    monkeypatch.setattr(nd, "BUCKET_ROWS", 4)
    split = nd.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in split} == want


def test_repeated_rows_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (4, None)], "doc_id long, text string")
    rows = nd.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows) == [(0, 5), (4, 4), (5, 5), (5, 5)]
    assert nd.drop_near_duplicates(docs).count() == 4
    assert nd.near_duplicate_groups(docs.limit(0)).count() == 0
