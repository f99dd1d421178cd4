"""Winnowing against its definition, and its promise for shared passages."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bazaarflow.llm.winnowing import fingerprint, likeness, marks


def winnow(df, text, out, **settings):
    return df.withColumn(out, marks(F.col(text), **settings))


def test_marks_are_the_rightmost_minima_of_all_windows(spark):
    rnd = random.Random(1)
    texts = [" ".join(rnd.choices(["a", "b", "ça", "D"], k=n)) for n in [*range(0, 16), 40, 41, 300]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    every = {r.i: r.m for r in winnow(df, "text", "m", window=1).collect()}
    for r in winnow(df, "text", "m").collect():
        grams = [(x.place, x.hash) for x in sorted(every[r.i])]
        windows = [grams[i : i + 8] for i in range(max(1, len(grams) - 7))] if grams else []
        want = {min(w, key=lambda g: (g[1], -g[0])) for w in windows}
        assert {(x.place, x.hash) for x in r.m} == want
    assert [len(every[i]) for i in (0, 1, 4, 5, 6, 15)] == [0, 1, 1, 1, 2, 11]


def test_shared_passages_share_a_mark(spark):
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choices("abcdefgh", k=5))
    rows = []
    for i in range(60):
        passage = [word() for _ in range(12)]
        sides = [" ".join([word() for _ in range(rnd.randint(0, 40))] + passage + [word() for _ in range(20)]) for _ in "ab"]
        rows.append((i, sides[0], sides[1].upper() + "!"))
    df = winnow(winnow(spark.createDataFrame(rows, "i int, a string, b string"), "a", "x"), "b", "y")
    assert df.filter(likeness(F.col("x"), F.col("y")) > 0).count() == 60


def test_odd_texts(spark):
    rows = [(None, "x"), ("", "x"), ("漢字仮名", "x"), ("word " * 50_000, "x"), (None, "x")]
    df = winnow(spark.createDataFrame(rows, "text string, hash string"), "text", "m")
    found = df.select("text", F.size("m").alias("n"), fingerprint(F.col("m")).alias("f"), likeness(F.col("m"), F.col("m")).alias("same")).collect()
    assert [r.n > 0 for r in found] == [False, False, True, True, False]
    assert all(len(r.f) == 16 and r.same == 1 for r in found) and found[0].f == found[4].f
    assert winnow(df.limit(0), "text", "m").count() == 0
