"""Resharding: flows against all ways to route them, equal sizes, few moves and unchanged rows."""

from __future__ import annotations

import itertools
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarflow.llm import resharding


def cheapest(supply, capacity, cost):
    """The least cost of sending whole units, by trying every split."""
    best = np.inf

    def go(i, room, spent):
        nonlocal best
        if i == len(supply):
            best = min(best, spent)
            return
        for split in itertools.product(*(range(min(supply[i], r) + 1) for r in room)):
            if sum(split) == supply[i]:
                go(i + 1, [r - s for r, s in zip(room, split)], spent + sum(s * c for s, c in zip(split, cost[i])))

    go(0, list(capacity), 0)
    return best


def test_flows_cost_the_least():
    rng = np.random.default_rng(5)
    for _ in range(60):
        supply, cost = rng.integers(0, 5, 3), rng.integers(0, 6, (3, 3)).astype(float)
        capacity = rng.integers(1, 5, 3) + int(np.ceil(supply.sum() / 3))
        flow = resharding.minimum_cost_flow(supply, capacity, cost)
        assert np.allclose(flow.sum(1), supply) and (flow.sum(0) <= capacity + 1e-6).all() and (flow >= -1e-6).all()
        assert (flow * cost).sum() == pytest.approx(cheapest(supply, capacity, cost))


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(2)
    rows = [(i, "é" * int(rnd.lognormvariate(4, 1)), rnd.choice(["a", "a", "a", "b", "c", None]), 7) for i in range(3000)]
    rows += [(5000, None, "d", 7), (5001, "", "d", 7), (None, "x", "a", 7), (0, *rows[0][1:]), (0, *rows[0][1:])]
    return spark.createDataFrame(rows, "doc_id long, text string, home string, shard int").repartition(5)


def test_shards_are_even_and_few_bytes_move(spark, docs):
    placed = resharding.shard_places(docs.drop("shard"), F.col("home"), 6).toPandas()
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    want = [(-1 if d is None else d, len(t.encode()) + 8, zlib.crc32(t.encode())) for d, t in texts]
    got = placed.fillna({"doc_id": -1})[["doc_id", "size", "text_crc32"]]
    assert sorted(got.itertuples(index=False, name=None)) == sorted(want)
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() - sizes.min() < 0.01 * sizes.mean()
    for _, own in placed.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    before = placed.groupby("old_shard")["size"].sum()
    least = sum(max(0, s - sizes.mean()) for s in before)
    moved = placed[placed.shard != placed.old_shard]["size"].sum()
    assert moved < 1.02 * least + 1000


def test_only_affected_shards_are_rewritten(spark, docs, scratch_dir):
    even = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("same size").alias("text"), (F.col("id") % 4).alias("home"))
    grown = even.unionByName(even.filter("home = 0").limit(0))
    assert resharding.rewrite_shards(grown, F.col("home"), 4, f"{scratch_dir}/even") == []
    numbers = resharding.rewrite_shards(docs.drop("shard"), F.col("home"), 6, f"{scratch_dir}/out")
    assert numbers == list(range(6))
    assert spark.read.parquet(f"{scratch_dir}/out").count() == docs.count()


@pytest.mark.parametrize("shards", [3, 6])
def test_places_are_those_of_the_written_shards(spark, docs, scratch_dir, shards):
    path = f"{scratch_dir}/places"
    found = resharding.shard_places(docs.drop("shard"), F.col("home"), shards, path).collect()
    stored = spark.read.parquet(path).select("shard", "doc_id", "text", "home").collect()
    want = sorted((r.shard, -1 if r.doc_id is None else r.doc_id, zlib.crc32((r.text or "").encode())) for r in stored)
    assert sorted((r.shard, -1 if r.doc_id is None else r.doc_id, r.text_crc32) for r in found) == want


def test_shards_that_stay_are_not_written(spark, scratch_dir):
    """Four even shards stay as they are; their documents still have places."""
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("same size").alias("text"), (F.col("id") % 4).alias("home"))
    found = resharding.shard_places(rows, F.col("home"), 4, f"{scratch_dir}/even").collect()
    assert len(found) == 4000 and all(r.shard == r.old_shard for r in found)
    assert not list(Path(scratch_dir).rglob("shard=*"))


def test_no_documents(docs):
    assert resharding.shard_places(docs.limit(0), F.col("home"), 6).count() == 0
