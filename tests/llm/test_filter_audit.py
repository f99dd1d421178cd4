"""The filter audit against applying the filters one after the other."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from bazaarflow.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fails(rows):
    """The filters that each (doc_id, text, lang) fails."""
    first = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    found = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < doc_id,
        }
        found.append({letter for letter, failed in fails.items() if failed})
    return found


def plain_audit(rows, labels):
    """Apply the filters in every order, document by document."""
    fails = plain_fails(rows)
    count, shapley = Counter(), Counter()
    parts = {lang or "" for _, _, lang in rows}
    for order in map("".join, permutations("ABCDE")):
        for (doc_id, _, lang), failed in zip(rows, fails):
            quality, toxic = labels.get(doc_id, (0, 0))
            there = True
            for step, letter in enumerate(order, 1):
                key = (lang or "", order, step)
                if letter in failed:
                    count[*key, "removed" if there else "redundant"] += 1
                    count[*key, "unique_fails"] += failed == {letter}
                    count[*key, "good_lost"] += there and quality == 1
                    count[*key, "toxic_lost"] += there and toxic == 1
                    shapley[lang or "", letter] += there
                    there = False
                count[*key, "kept"] += there
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    return {
        (part, order, step): (*(count[part, order, step, c] for c in names), shapley[part, order[step - 1]])
        for part in parts
        for order in map("".join, permutations("ABCDE"))
        for step in range(1, 6)
    }


def audited(spark, rows, labels):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS n", "'x' AS fails")
    marks = spark.createDataFrame([(d, *m) for d, m in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(docs, marks).collect()
    return {tuple(r)[:3]: tuple(r)[3:] for r in found}, len(found)


def test_effects_equal_filtering_step_by_step(spark):
    rnd = random.Random(11)
    words = [f"w{i}" for i in range(400)] + ["LOUD", "É", "a|b", "$"]
    texts = [None, "", " \n", "ABC", "#"]
    for size in (5, 99, 100, 101, 300):
        texts += [" ".join(rnd.sample(words[:400], size)), " ".join(rnd.choice(words[:60]) for _ in range(size))]
        texts += [" ".join(rnd.choice(words[:400]).upper() for _ in range(size)), " ".join(rnd.choice(words) for _ in range(size))]
    rows = [(i, rnd.choice(texts), rnd.choice(["de", "en", "", None])) for i in range(300)]
    labels = {i: (rnd.randrange(2), rnd.randrange(2)) for i in rnd.sample(range(300), 120)}
    found, n = audited(spark, rows, labels)
    assert found == plain_audit(rows, labels) and n == 3 * 600


def test_documents_at_a_threshold_pass(spark):
    hundred = " ".join(f"w{i}" for i in range(100))
    repeats = " ".join(f"w{i % 80}" for i in range(100))
    assert filter_audit.failed_by_text(hundred.encode()) == ""
    assert filter_audit.failed_by_text(repeats.encode()) == ""
    assert filter_audit.failed_by_text(b"A" + b"b" * 9) == "A"
    assert filter_audit.failed_by_text(b"A" + b"b" * 8) == "AC"


def test_an_empty_table_and_no_labels(spark):
    assert audited(spark, [], {}) == ({}, 0)
    found, n = audited(spark, [(1, "x", "en"), (2, "x", "en")], {})
    assert n == 600 and found["en", "EABCD", 1] == (1, 1, 0, 0, 0, 0, 60)
