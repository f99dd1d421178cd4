"""Packing: exact round trips, token ids of the plain tokenizer, and the best packing of small cases."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from bazaarflow.llm import packing
from bazaarflow.llm.tokens import TextTokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain, ours = Tokenizer.from_file(path), TextTokenizer(path)
    rnd = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "b'", "'s", "12", ".", "é", " ", "\x1c", "　", "!", "<|endoftext|>"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 12))) for _ in range(3000)]
    for text in [*texts, "long" * 20_000, " " * 50_000]:
        found = np.frombuffer(ours.encode(text), "<u4").tolist()
        assert found == plain.encode(text, add_special_tokens=False).ids, repr(text[:50])


def fewest(lengths, capacity):
    """The fewest bins for a handful of lengths, by trying every assignment."""
    best = len(lengths)

    def go(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + lengths[i] <= capacity:
                bins[k] += lengths[i]
                go(i + 1, bins)
                bins[k] -= lengths[i]
        go(i + 1, bins + [lengths[i]])

    go(0, [])
    return best


def test_small_packings_are_as_small_as_they_can_be():
    rnd = random.Random(3)
    for _ in range(150):
        capacity = rnd.randint(8, 40)
        lengths = sorted((rnd.randint(2, capacity) for _ in range(rnd.randint(1, 9))), reverse=True)
        counts = {x: lengths.count(x) for x in lengths}
        packed = packing.pack_lengths(counts, capacity)
        placed = [x for filling, times in packed for x in filling * times]
        assert sorted(placed, reverse=True) == lengths
        assert all(sum(filling) <= capacity for filling, _ in packed)
        assert sum(times for _, times in packed) == fewest(lengths, capacity)
        assert packing.fewest_sequences(counts, capacity) <= fewest(lengths, capacity)


def test_large_counts_meet_the_lower_bound():
    rnd = random.Random(4)
    counts = {k: rnd.randint(1, 10**9) for k in range(2, 2049)}
    packed = packing.pack_lengths(counts, 2048)
    assert sum(n for _, n in packed) <= packing.fewest_sequences(counts, 2048) * 1.004


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(7)
    rows = [(i + 1, " ".join(rnd.choices(["tree", "a", "Wörter,", "x9", "\n"], k=rnd.choice([1, 30, 300, 3000])))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, rows[3][1]), (102, rows[3][1]), (None, "no id"), (103, "word " * 30_000)]
    return spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, length string").repartition(4)


def test_every_piece_has_one_place_and_the_documents_ids(spark, docs):
    placed = packing.pack_documents(docs, TOKENIZER).toPandas()
    plain = Tokenizer.from_file(TOKENIZER)
    want = []
    for row in docs.collect():
        ids = np.array([*plain.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % 2048 or 2048
        cuts = [0, *range(first, len(ids) + 1, 2048)]
        want += [(row.doc_id or -1, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    got = placed.fillna({"doc_id": -1})[["doc_id", "piece", "start", "length", "ids_crc32"]]
    assert sorted(got.itertuples(index=False, name=None)) == sorted(want)
    for _, own in placed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 2048
    counts = placed.length.value_counts().to_dict()
    assert placed.sequence_id.nunique() <= packing.fewest_sequences(counts, 2048) + 1


def test_sequences_hold_the_packed_ids(spark, docs):
    once = docs.filter("doc_id < 100")
    placed = packing.pack_documents(once, TOKENIZER)
    sequences = {r.sequence_id: r.ids for r in packing.training_sequences(once, placed, TOKENIZER).collect()}
    for r in placed.collect():
        own = np.array(sequences[r.sequence_id][r.offset : r.offset + r.length], "<u4")
        assert zlib.crc32(own.tobytes()) == r.ids_crc32


def test_no_documents_give_no_sequences(docs):
    assert packing.pack_documents(docs.limit(0), TOKENIZER).count() == 0
