"""Text statistics against plain counting, and verdicts on texts made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np

from bazaarflow.llm import quality_rules as rules
from bazaarflow.llm.text_statistics import STATISTICS, text_statistics


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text or ""),
        "n_dup_lines": sum(x in lines[:i] for i, x in enumerate(lines)),
        "n_repeat_words": len(covered),
        "n_distinct_words": len(set(words)),
    }


def test_statistics_equal_plain_counts():
    rnd = random.Random(2)
    parts = ["a", "bé", "C!", "#x", "\n", "\r", "\x0b", " ", "|", "same line here now ok\n", "\x1c"]
    for _ in range(400):
        text = "".join(x + rnd.choice(["", " "]) for x in rnd.choices(parts, k=rnd.randint(0, 30)))
        found = dict(zip(STATISTICS, text_statistics(text.encode())))
        want = plain(text)
        assert {k: found[k] for k in want} == want, repr(text)
    assert set(text_statistics(None)) == {0}


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(1)
    good = rng.random(40_000) < 0.85
    votes = np.zeros((len(good), 4))
    for rule, (on_good, on_bad) in enumerate([(0.01, 0.8), (0.02, 0.7), (0.01, 0.6), (0.3, 0.3)]):
        votes[:, rule] = np.where(rng.random(len(good)) < np.where(good, on_good, on_bad), -1, 1)
    kinds, count = np.unique(votes, axis=0, return_counts=True)
    model = rules.fit_votes(kinds, count.astype(float))
    against = [w[0] for w in model.weights]
    assert max(against[:3]) < -2 and against[3] > -0.5
    assert abs(1 / (1 + np.exp(-model.prior)) - 0.85) < 0.03


def prose(rnd, n):
    words = ["river", "stone", "walked", "the", "of", "green", "evening", "letters", "quiet", "a", "house", "under"]
    return " ".join(rnd.choice(words) + str.lower(chr(97 + rnd.randrange(26))) + (". " if i % 9 == 8 else "") for i in range(n))


def test_noisy_texts_go_and_clean_ones_stay(spark):
    rnd = random.Random(4)
    rows = [(i, prose(rnd, rnd.randint(30, 300))) for i in range(300)]
    rows += [(1000 + i, prose(rnd, 80).replace(" ", "*** ")) for i in range(30)]
    rows += [(2000, None), (2001, ""), (2002, "too short"), (2003, "again and again and so on " * 20), (None, rows[0][1]), (0, rows[0][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int").repartition(3)
    kept = {}
    for r in rules.judge_documents(docs).collect():
        kept.setdefault(r.doc_id, r.kept)
    assert all(kept[i] for i in range(300)) and kept[None]
    assert not any(kept[i] for i in kept if i and i >= 1000)
    left = rules.keep_good_documents(docs)
    assert left.columns == docs.columns and left.count() == 302
    assert rules.judge_documents(docs.limit(0)).count() == 0 and rules.keep_good_documents(docs.limit(0)).count() == 0
