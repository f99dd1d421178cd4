"""Middle-last documents against a plain tokenisation, and back again."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from bazaarflow.llm import fill_in_middle as fim

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_forms(doc_id, text):
    """The document's tokens, form and output, by cutting it at every token."""
    text = text or ""
    draws = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(draws[8 * i : 8 * i + 8], 16) for i in range(4)]
    tokens = TOKEN.findall(text)
    n = len(tokens)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:low], tokens[low:high], tokens[high:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def sample_texts():
    rnd = random.Random(3)
    words = ["a", "über", "naïve", "日本", "x" * 40, " ", "🙂", "<", "<P", "end."]
    gaps = [" ", "  ", "\n", "\t\r\n", "\x0b"]
    passage = " ".join(rnd.choice(words) for _ in range(900))
    texts = [None, "", " ", "\n\n ", "one", " one", "one ", "a <P> b", "x <S>", "<M>", "z" * 70_000, "ab" * 9_000 + " "]
    texts += ["".join(rnd.choice(gaps) + rnd.choice(words) for _ in range(rnd.randrange(400))) for _ in range(150)]
    return texts + [f"start {i} {passage} end {i}\n" for i in range(40)]


def test_every_document_is_cut_at_tokens_and_can_be_restored(spark):
    texts = sample_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("form", F.lit("own"))
    moved = fim.fill_in_middle(docs)
    rows = moved.withColumn("again", fim.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_forms(r.doc_id, texts[r.doc_id])
        assert r.again == (texts[r.doc_id] or "")


@pytest.mark.parametrize("block", [64, 1 << 20])
def test_chunks_depend_on_the_content_alone(monkeypatch, block):
    monkeypatch.setattr(fim, "BLOCK", block)
    rnd = random.Random(5)
    passage = bytes(rnd.choice(b"abcdefgh ") for _ in range(20_000))
    counter = fim.ChunkCounter()
    for before in (b"", b"other words ", b"x" * 777):
        text = before + passage
        ends = fim.chunk_ends(text)
        assert ends[-1] == len(text) and ends == sorted(set(ends))
        starts, begun = counter.summaries(text)
        assert begun[-1] == len(text.split())
        for k in (1, 2, 1000, int(begun[-1])):
            assert len(text[: fim.token_end(text, starts, begun, k)].split()) == k
    if block > 64:
        shared = {passage[a:b] for a, b in zip([0, *fim.chunk_ends(passage)], fim.chunk_ends(passage))}
        assert len(shared & set(counter.words)) > 0.9 * len(shared)
        assert len(counter.words) < 1.3 * len(shared)


def test_an_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert fim.fill_in_middle(spark.createDataFrame([], schema)).count() == 0
    twice = fim.fill_in_middle(spark.createDataFrame([(None, "a b c")] * 2 + [(7, "a b c")] * 2, schema)).collect()
    assert len(twice) == 4 and len({(r.doc_id, r.output) for r in twice}) == 2
