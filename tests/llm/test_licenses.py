"""License phrases against plain word matching, and expressions worked out by hand."""

from __future__ import annotations

import random
import re

import pytest

from bazaarflow.llm import licenses


def plain_places(text, phrases):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for phrase, label in phrases.items():
        n = len(phrase.split())
        places += [(i, label) for i in range(len(words)) if words[i : i + n] == phrase.split()]
    return len(words), sorted(places)


def test_phrases_stand_where_their_words_do():
    rnd = random.Random(1)
    parts = ["CC", "by", "cc-BY", "all", "Rights", "reserved", "General", "public", "license", "é", "x1", ".", "\n", "İ"]
    for _ in range(2000):
        text = "".join(x + rnd.choice([" ", " ", ""]) for x in rnd.choices(parts, k=rnd.randint(0, 25)))
        n, found, score = licenses.scan_text(text.encode(), tuple(licenses.PHRASES.items()))
        places = sorted((word, label) for kind, label, word, _ in found if kind == "phrase")
        assert (n, places) == plain_places(text, licenses.PHRASES), repr(text)
        assert 0 <= score <= 1


@pytest.mark.parametrize(
    ("text", "names", "score"),
    [
        ("MIT", ["MIT"], 1.0),
        (" MIT OR GPL-3.0-only */", ["MIT", "GPL-3.0-only"], 1.0),
        ("MIT AND GPL-3.0-only", ["MIT", "GPL-3.0-only"], 0.3),
        ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", ["GPL-2.0-only", "MIT"], 0.6),
        ("(MIT OR AGPL-3.0-only) AND (LGPL-2.1-only OR GPL-2.0-only)", ["MIT", "AGPL-3.0-only", "LGPL-2.1-only", "GPL-2.0-only"], 0.6),
        ("MIT OR AGPL-3.0-only AND GPL-2.0-only", ["MIT", "AGPL-3.0-only", "GPL-2.0-only"], 1.0),
        ("MIT Copyright by us", ["MIT"], 1.0),
        ("((MIT and (", ["MIT"], 1.0),
        ("SSPL-1.0", ["SSPL-1.0"], 0.5),
        ("MIT AND LicenseRef-Proprietary", ["MIT", "LicenseRef-Proprietary"], 0.5),
    ],
)
def test_expressions(text, names, score):
    assert licenses.evaluate_expression(text) == (names, score)


def test_text_without_an_expression():
    assert licenses.evaluate_expression(" */") is None and licenses.evaluate_expression("OR MIT") is None


def test_every_tag_of_a_long_text_has_its_place():
    line = "é one,two\n# SPDX-License-Identifier: MIT\n"
    n, found, _ = licenses.scan_text(line.encode() * 20_000, ())
    assert n == 7 * 20_000 and [word for _, _, word, _ in found] == [7 * i + 3 for i in range(20_000)]


def test_documents(spark):
    rows = [
        (1, "// SPDX-License-Identifier: MIT OR Apache-2.0\ncode"),
        (2, "Licensed under the Apache License, Version 2.0."),
        (3, "All rights reserved. Licensed under CC BY-NC 4.0."),
        (4, None),
        (4, None),
        (None, ""),
        (5, "word " * 60_000 + "all rights reserved"),
    ]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    found = {r.doc_id: (r.n_words, [tuple(x) for x in r.statements], r.score) for r in licenses.scan_licenses(docs).collect()}
    assert found[1] == (9, [("identifier", "MIT", 0, 3), ("identifier", "Apache-2.0", 0, 3)], 1.0)
    assert found[2] == (8, [("notice", "Apache-2.0", 3, 5)], 1.0)
    assert found[3][2] == 0.0 and {x[1] for x in found[3][1]} == {"reserved", "cc-by", "CC-BY-NC-4.0"}
    assert found[4] == found[None] == (0, [], 0.5)
    assert found[5] == (60_003, [("phrase", "reserved", 60_000, 3)], 0.0)
    assert licenses.scan_licenses(docs.limit(0)).count() == 0
