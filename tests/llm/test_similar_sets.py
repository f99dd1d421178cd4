"""Similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from bazaarflow.llm import similar_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text, width=3):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_links(rows, percent=90):
    """Per row: its set's size, the smallest id it is linked to over any way, and its links."""
    sets = [plain_set(text) for _, text in rows]
    linked = [
        [j for j, b in enumerate(sets) if i != j and a and b and 100 * len(a & b) >= percent * len(a | b)]
        for i, a in enumerate(sets)
    ]
    found = []
    for i, (doc_id, _) in enumerate(rows):
        seen, left = {i}, [i]
        while left:
            new = set(linked[left.pop()]) - seen
            seen |= new
            left += new
        ids = [rows[j][0] for j in seen if rows[j][0] is not None]
        found.append((doc_id, len(sets[i]), min(ids, default=None), len(linked[i])))
    return sorted(found, key=repr)


def edited(rnd, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rnd.randrange(len(words))
        words[at : at + rnd.randrange(2)] = [rnd.choice(("new", "other", "x"))] * rnd.randrange(1, 3)
    return words


def sample_rows():
    rnd = random.Random(13)
    vocabulary = [f"w{i}" for i in range(500)] + ["Über", "É", "日本"]
    texts = [None, "", " \n ", "one", "One", "one two", "two one", "a a a a a a", "a a a", "x\x0by z"]
    for size in (5, 9, 10, 11, 19, 20, 21, 60, 150, 400, 1200):
        for _ in range(3):
            words = [rnd.choice(vocabulary) for _ in range(size)]
            texts += [" ".join(edited(rnd, words, rnd.randrange(size // 25 + 2))) for _ in range(12)]
            texts += [" ".join(words), " ".join(words).upper(), " ".join(words[: size * 9 // 10])]
    rows = list(enumerate(texts)) + [(None, texts[-1]), (None, texts[20]), (None, "alone"), (7, texts[30]), (7, texts[30])]
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("group_hashes", [1 << 22, 40_000])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, group_hashes):
    monkeypatch.setattr(similar_sets, "GROUP_HASHES", group_hashes)
    rows = sample_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS set_id", "1 AS copies", "2 AS key")
    found = similar_sets.similar_documents(docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    expected = plain_links(rows)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == expected
    assert sum(links > 0 for *_, links in expected) > 200


@pytest.mark.parametrize("percent", [75, 80, 90, 95])
def test_similar_sets_share_a_signature(percent):
    rnd = np.random.default_rng(percent)
    for _ in range(3000):
        size = int(10 ** rnd.uniform(0.5, 3.3))
        values = rnd.integers(0, 2**63, 2 * size + 2).astype(np.uint64)
        dropped = int(rnd.integers(0, size * (100 - percent) // 100 + 1))
        one = values[:size]
        other = values[dropped : size + int(rnd.integers(0, dropped + 1))]
        common = len(np.intersect1d(one, other))
        if dropped and 100 * common >= percent * len(np.union1d(one, other)):
            assert np.intersect1d(similar_sets.signatures(one, percent), similar_sets.signatures(other, percent)).size


def test_chains_of_links_lead_to_the_first_row():
    rnd = random.Random(2)
    order = rnd.sample(range(200), 200)
    linked = np.zeros((200, 200), bool)
    for a, b in zip(order[:150], order[1:150]):
        linked[a, b] = linked[b, a] = True
    root = similar_sets.first_reachable(linked)
    assert {int(root[i]) for i in order[:150]} == {min(order[:150])}
    assert all(root[i] == i for i in order[150:])


def test_an_empty_table_and_unlike_texts(spark):
    schema = "doc_id long, text string"
    assert similar_sets.similar_documents(spark.createDataFrame([], schema)).count() == 0
    found = similar_sets.similar_documents(spark.createDataFrame([(2, "a b c d"), (1, None)], schema)).collect()
    assert sorted(tuple(r) for r in found) == [(1, 0, 1, 0), (2, 2, 2, 0)]
