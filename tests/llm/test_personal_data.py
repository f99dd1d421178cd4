"""Personal data against plain regular expressions; all addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from bazaarflow.llm import personal_data as pd_

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    spans = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(digits[::-1])]
            luhn = sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
            if {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".") if kind == "ip"),
                "card": 13 <= len(digits) <= 19 and luhn,
                "phone": 9 <= len(digits) <= 15,
            }[kind]:
                spans.append((kind, m.start(), m.end()))
    return spans


def test_forms_equal_plain_matching(spark):
    rnd = random.Random(1)
    parts = ["a@b.cc", "_x", "@", ".", "1", "255.1.2.3", "300.1.1.1", "4111 1111 1111 1111", "+1 (499) 555-0100", "é", "😀", " ", "-", "\n", "+", "%d@e.ff", "9" * 13, "0" * 16, "1.2.3.4.5.6.7.8"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 9))) for _ in range(1500)]
    texts += ["1 " * 30_000, "a" * 100_000 + "@", "7" * 50_000 + ".", "1." * 20_000]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(8)
    for r in df.select("i", pd_.entities(F.col("text")).alias("e")).collect():
        assert [(x.kind, x.start, x.end) for x in r.e] == plain_spans(texts[r.i]), repr(texts[r.i][:200])


def test_words_that_give_an_entity_away(spark):
    rnd = random.Random(2)
    word = lambda: rnd.choice(["river", "stone", "green", "house", "under", "evening", "quiet", "letters"])
    prose = lambda n: " ".join(word() for _ in range(n))
    rows = [(i, prose(40)) for i in range(200)]
    rows += [(300 + i, f"{prose(20)} write to Zebulon at zeb@example.org {prose(20)}") for i in range(5)]
    rows += [(400, None), (401, ""), (None, rows[200][1]), (300, rows[200][1])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, spans int")
    found = pd_.find_personal_data(docs)
    texts = dict(rows)
    seen = found.collect()
    assert len(seen) == len(rows)
    for r in seen:
        values = [(s.kind, (texts[r.doc_id] or "")[s.start : s.end]) for s in r.spans]
        if r.doc_id is None or 300 <= r.doc_id < 400:
            assert values[0] == ("email", "zeb@example.org") and ("term", "Zebulon") in values
            assert not {v for k, v in values if k == "term"} & {"river", "stone", "green", "house"}
        else:
            assert not values
    hidden = docs.filter("doc_id = 301").join(found, "doc_id").select(pd_.redact(docs["text"], found["spans"])).first()[0]
    assert "[term]" in hidden and "[email]" in hidden and "zeb" not in hidden.lower() and hidden.startswith(rows[201][1][:20])
    assert pd_.find_personal_data(docs.limit(0)).count() == 0


def terms_of(spark, rows):
    found = pd_.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = dict(rows)
    return {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "term"] for r in found.collect()}


def test_words_that_give_a_unique_entity_away(spark):
    rnd = random.Random(3)
    prose = lambda n: " ".join(rnd.choices(["river", "stone", "green", "house", "under", "evening", "quiet"], k=n))
    rows = [(i, prose(40)) for i in range(300)]
    rows.append((500, f"{prose(30)} call Zebulon +1 (499) 555-0100 {prose(30)}"))
    rows += [(600 + i, f"{prose(30)} Quux p{i}@quuxcorp.example {prose(30)}") for i in range(12)]
    found = terms_of(spark, rows)
    for i, _ in rows:
        assert found[i] == (["call", "Zebulon"] if i == 500 else ["Quux"] if i >= 600 else []), i


def test_revealing_words_count_wherever_they_stand(spark):
    rnd = random.Random(4)
    prose = lambda n: " ".join(rnd.choices(["river", "stone", "green", "house", "under", "evening", "quiet"], k=n))
    rows = [(i, prose(40)) for i in range(300)]
    rows.append((500, f"Zebulon {prose(60)} +1 (499) 555-0100 😀 {prose(60)} zebulon"))
    assert terms_of(spark, rows) == {i: ["Zebulon", "zebulon"] if i == 500 else [] for i, _ in rows}
