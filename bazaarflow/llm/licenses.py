"""Find license statements in documents and say how freely each text may be used.

One Aho-Corasick automaton finds all phrases, notices and identifier tags in a
single pass over a text's words.  Behind a tag stands a license expression
such as ``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause``;
a shunting-yard parser evaluates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Phrases that are reported under a label of their own, as words.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Wording of license notices, as words, and the license it states.
NOTICES = {
    "apache license version 2 0": "Apache-2.0",
    "mit license": "MIT",
    "permission is hereby granted free of charge to any person obtaining a copy": "MIT",
    "redistribution and use in source and binary forms": "BSD-3-Clause",
    "gnu general public license version 2": "GPL-2.0-only",
    "gnu general public license version 3": "GPL-3.0-only",
    "gnu lesser general public license": "LGPL-3.0-only",
    "gnu affero general public license": "AGPL-3.0-only",
    "mozilla public license": "MPL-2.0",
    "cc by 4 0": "CC-BY-4.0",
    "cc by sa 4 0": "CC-BY-SA-4.0",
    "cc by nc 4 0": "CC-BY-NC-4.0",
    "cc by nd 4 0": "CC-BY-ND-4.0",
    "cc0 1 0": "CC0-1.0",
    "dedicated to the public domain": "CC0-1.0",
}
TAG = "spdx license identifier"
TAG_TEXT = re.compile(rb"(?<![A-Za-z0-9\x80-\xff])spdx-license-identifier[ \t]*:", re.I)
TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9.+-]+)")
#: How freely a text may be used, by the start of its license's name; 0 is not at all.
FREEDOM = {
    "cc-by-nc": 0.1,
    "cc-by-nd": 0.1,
    "cc-by-sa": 0.5,
    "agpl": 0.2,
    "gpl": 0.3,
    "lgpl": 0.6,
    "mpl": 0.6,
    "epl": 0.6,
    "reserved": 0.0,
} | dict.fromkeys(("mit", "apache", "bsd", "0bsd", "isc", "zlib", "unlicense", "cc0", "cc-by", "bsl-1.0", "python", "psf"), 1.0)
#: The score of a text that states no license or an unknown one, and what an exception raises copyleft to.
UNSTATED = 0.5
EXCEPTED = 0.6
PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def freedom(license_: str) -> float:
    """The score of one license; one that isn't listed may allow anything or nothing."""
    name = license_.lower()
    return next((score for start, score in FREEDOM.items() if name.startswith(start)), UNSTATED)


def expression_tokens(text: str) -> Iterator[str]:
    """Tokens of the license expression at the start of ``text``, up to where it can't go on."""
    operand, depth, at = True, 0, 0
    while match := TOKEN.match(text, at):
        token = match[1]
        if operand != (token == "(" or token not in ("(", ")") and token.lower() not in PRECEDENCE):
            return
        if token == ")" and not depth:
            return
        depth += (token == "(") - (token == ")")
        operand = token == "(" or token.lower() in PRECEDENCE
        yield token
        at = match.end()


def evaluate_expression(text: str) -> tuple[list[str], float] | None:
    """The licenses an expression names and its freedom; None if there is no expression.

    The user may choose at ``OR``, must obey both sides of ``AND``, and
    ``WITH`` names an exception from the license before it.  A dangling
    operator or open bracket at the end is ignored.
    """
    values: list[float] = []
    waiting: list[str] = []
    names: list[str] = []

    def apply() -> None:
        operator = waiting.pop()
        if operator == "(" or len(values) < 2:
            return
        right, left = values.pop(), values.pop()
        values.append({"or": max(left, right), "and": min(left, right), "with": max(left, EXCEPTED)}[operator])

    tokens = list(expression_tokens(text))
    while tokens and (tokens[-1] == "(" or tokens[-1].lower() in PRECEDENCE):
        tokens.pop()
    for token in tokens:
        kind = token.lower()
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif kind in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[kind]:
                apply()
            waiting.append(kind)
        else:
            exception = bool(waiting) and waiting[-1] == "with"
            values.append(EXCEPTED if exception else freedom(token))
            if not exception:
                names.append(token)
    while waiting:
        apply()
    return (names, values[-1]) if names else None


#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
WORDS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


@lru_cache(maxsize=8)
def _automaton(phrases: tuple[tuple[str, str], ...]) -> ahocorasick.Automaton:
    found: dict[str, list[tuple[str, str, int]]] = {}
    kinds = {"phrase": dict(phrases), "notice": NOTICES, "tag": {TAG: ""}}
    for kind, wording in kinds.items():
        for phrase, label in wording.items():
            found.setdefault(phrase, []).append((kind, label, len(phrase.split())))
    automaton = ahocorasick.Automaton()
    for phrase, meaning in found.items():
        automaton.add_word(f" {phrase} ", meaning)
    automaton.make_automaton()
    return automaton


def scan_text(text: bytes | None, phrases: tuple[tuple[str, str], ...]) -> tuple[int, list, float]:
    """The text's number of words, its statements ``(kind, label, word, words)`` and its score."""
    words = (text or b"").translate(WORDS).split()
    joined = f" {b' '.join(words).decode('utf-8', 'replace')} "
    found, scores, tagged = [], [], False
    counted = at = 0
    for end, meaning in _automaton(phrases).iter(joined):
        counted, at = counted + joined.count(" ", at, end), end
        for kind, label, length in meaning:
            if kind == "tag":
                tagged = True
            else:
                found.append((kind, label, counted - length, length))
                scores.append(freedom(label))
    if tagged:
        word = at = 0
        for tag in TAG_TEXT.finditer(text):
            word, at = word + len(text[at : tag.start()].translate(WORDS).split()), tag.start()
            line_end = text.find(b"\n", tag.end())
            line = text[tag.end() : line_end if line_end >= 0 else len(text)].decode("utf-8", "replace")
            if stated := evaluate_expression(line):
                found += [("identifier", name, word, 3) for name in stated[0]]
                scores.append(stated[1])
    return len(words), found, min(scores, default=UNSTATED)


STATEMENT = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("word", T.LongType()),
        T.StructField("words", T.LongType()),
    ]
)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None) -> DataFrame:
    """``(doc_id, n_words, statements, score)`` for every row of ``docs(doc_id, text)``.

    A statement has the ``kind`` of wording found (``phrase``, ``notice`` or
    ``identifier``), its ``label``, its first ``word`` and its number of
    ``words``.  Words are runs of ASCII letters and digits and of all other
    characters beyond ASCII.  ``score`` is the freedom of the strictest
    statement, ``UNSTATED`` without one.  NULL and empty texts state nothing;
    repeated rows and rows without ``doc_id`` are scanned like any others.
    """
    wanted = tuple((PHRASES if phrases is None else phrases).items())

    @F.pandas_udf(
        T.StructType(
            [
                T.StructField("n_words", T.LongType()),
                T.StructField("statements", T.ArrayType(STATEMENT)),
                T.StructField("score", T.DoubleType()),
            ]
        )
    )
    def scan(text: pd.Series) -> pd.DataFrame:
        rows = [scan_text(x, wanted) for x in text]
        keys = STATEMENT.fieldNames()
        return pd.DataFrame(
            {
                "n_words": [r[0] for r in rows],
                "statements": [[dict(zip(keys, x)) for x in r[1]] for r in rows],
                "score": [r[2] for r in rows],
            }
        )

    return docs.select("doc_id", scan(F.col("text").cast("binary")).alias("_s")).select("doc_id", "_s.*")
