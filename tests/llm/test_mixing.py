"""Mixing: the inverted distribution against its definition, and the shares of mixed sources."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from bazaarflow.llm import mixing


def test_inversion_equals_the_definition():
    rng = np.random.default_rng(1)
    chance, mean = rng.random(500), rng.choice([0.0, 0.3, 1.0, 7.5, 30.0], 500)
    for u, m, k in zip(chance, mean, mixing.invert_poisson(chance, mean)):
        upto = lambda n: math.fsum(math.exp(-m) * m**i / math.factorial(i) for i in range(n + 1))
        assert u < upto(k) + 1e-12 and (k == 0 or u >= upto(k - 1) - 1e-12)


def test_counts_have_the_mean_and_the_spread():
    key = np.arange(60_000) * 7919
    for mean in (0.2, 1.0, 5.0, 400.0):
        found = mixing.poisson_counts(key, np.full(len(key), mean))
        assert abs(found.mean() - mean) < 5 * math.sqrt(mean / len(key))
        assert abs(found.var() / mean - 1) < 0.05
        assert (found == mixing.poisson_counts(key, np.full(len(key), mean))).all()


def test_sources_reach_their_weights(spark):
    rows = [(i, "x" * (20 + i % 50), "big" if i % 10 else "small", "c") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, rate string").repartition(6)
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 1})
    assert mixed.columns == docs.columns
    found = mixed.collect()
    size = Counter()
    for r in found:
        size[r.source] += len(r.text)
    assert abs(size["small"] / sum(size.values()) - 0.5) < 0.05
    assert abs(sum(size.values()) / sum(len(r[1]) for r in rows) - 1) < 0.1
    assert {tuple(r) for r in found} <= set(rows)
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix_sources(docs, {"big": 1, "small": 1}).collect()))
    ids = [r.doc_id for r in found]
    assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.05


def test_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (None, "a b", "s"), (2, "", "empty"), (3, "long " * 50_000, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {tuple(r) for r in mixing.mix_sources(docs, seed=3).collect()}
    assert found <= set(rows)
    assert mixing.mix_sources(docs, {"other": 1.0}).filter("text > ''").count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0
