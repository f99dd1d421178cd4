"""Recurring lines made up for the test among prose that must stay."""

from __future__ import annotations

import random
import re

from bazaarflow.llm.line_templates import drop_recurring_lines

PASSAGE = " ".join(f"passage{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))


def test_boilerplate_goes_and_prose_stays(spark):
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choices("abcdefgh", k=rnd.randint(2, 7)))
    line = lambda: " ".join(["the", "of", "and"][: rnd.randint(0, 3)] + [word() for _ in range(rnd.randint(6, 25))])
    rows, clean = [], {}
    for i in range(120):
        own = [line() for _ in range(12)] + ["Of.", ""]
        clean[i] = "\n".join(own)
        extra = []
        if i % 3 == 0:
            extra.append(f"Page {i} of {i + 200} was printed on day {i * 7} for {word()} readers of this site today")
        if i % 10 == 1:
            extra.append(PASSAGE)
        rows.append((i, "\n".join(extra[:1] + own + extra[1:])))
    copy = "\n".join(line() for _ in range(9))
    rows += [(1000 + i, copy) for i in range(5)]
    rows += [(2000, None), (2001, ""), (2002, "\n" * 5000), (None, "short\nline"), (0, rows[0][1]), (0, rows[0][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, line int").repartition(4)
    found = drop_recurring_lines(docs)
    assert found.columns == docs.columns
    texts = {}
    for r in found.collect():
        texts.setdefault(r.doc_id, []).append(r.text)
    assert sum(map(len, texts.values())) == len(rows)
    assert {i: texts[i][0] for i in clean} == clean and len(set(texts[0])) == 1
    assert all(texts[1000 + i] == [copy] for i in range(5))
    assert [texts[i] for i in (2000, 2001, 2002, None)] == [[None], [""], ["\n" * 5000], ["short\nline"]]
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def prose(rnd, sentences):
    word = lambda: "".join(rnd.choices("abcdefgh", k=rnd.randint(3, 8)))
    return [" ".join(word() for _ in range(rnd.randint(6, 15))) + "." for _ in range(sentences)]


def texts_left(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    return [r.text for r in drop_recurring_lines(docs).orderBy("doc_id").collect()]


def test_passage_inside_a_line_goes(spark):
    rnd = random.Random(5)
    passage = " ".join([*prose(rnd, 2), "So it is.", *prose(rnd, 2)])
    own = [[" ".join(prose(rnd, 6)), " ".join(prose(rnd, 6)), prose(rnd, 1)[0]] for _ in range(40)]
    given = [f"{a} {passage} {b}\n{c}" if i < 4 else f"{a} {b}\n{c}" for i, (a, b, c) in enumerate(own)]
    assert texts_left(spark, given) == [f"{a} {b}\n{c}" for a, b, c in own]


def test_boilerplate_goes_from_short_pages_and_copies(spark):
    rnd = random.Random(6)
    notice = "\n".join(prose(rnd, 3))
    own = ["\n".join(prose(rnd, 14)) for _ in range(30)]
    page = prose(rnd, 1)[0]
    copy = "\n".join(prose(rnd, 9))
    copies = [f"{copy}\n{last}" for last in prose(rnd, 5)]
    given = [f"{notice}\n{x}" for x in [*own, page, *copies]]
    assert texts_left(spark, given) == [*own, page, *copies]


def test_short_lines_of_many_documents_go(spark):
    rnd = random.Random(7)
    own = ["\n".join(prose(rnd, 8)) for _ in range(40)]
    given = [f"Home | News\n{x}\nAll rights reserved." if i < 20 else x for i, x in enumerate(own)]
    given[30] += "\nSo it goes."
    given[31] += "\nSo it goes."
    given[32] += "\nSo it goes."
    assert texts_left(spark, given) == own[:20] + given[20:]


def test_edited_copies_keep_the_text_they_share(spark):
    rnd = random.Random(8)
    shared = prose(rnd, 10)
    given = [prose(rnd, 12) for _ in range(20)]
    for i in range(4):  # each has 7 of the 10 sentences, and three of its own
        given.append([prose(rnd, 1)[0] if (j + i) % 10 < 3 else s for j, s in enumerate(shared)])
    given.append(shared)
    texts = [" ".join(x) for x in given]
    assert texts_left(spark, texts) == texts


def plain_places(texts, min_documents):
    """The sentences of unlike texts whose words are mostly those of their template, one by one."""
    sentences = {(i, j): s.split(" ") for i, t in enumerate(texts) for j, s in enumerate(t.split("\n"))}
    general = {k: [re.sub("[0-9]+", "0", w) for w in words] for k, words in sentences.items()}
    found = set()
    for k, words in general.items():
        alike = [(i, other) for (i, _), other in general.items() if len(other) == len(words) and other[:3] == words[:3]]
        fixed = sum(len({i for i, other in alike if other[at] == word}) >= min_documents for at, word in enumerate(words))
        if len(words) >= 5 and fixed >= 0.8 * len(words):
            found.add(k)
    return found


def test_templates_equal_those_found_one_by_one(spark):
    rnd = random.Random(9)
    templates = [s.split(" ") for s in prose(rnd, 12)]
    given = []
    for _ in range(60):
        lines = [s for s in prose(rnd, 12)]
        for words in rnd.sample(templates, 2):
            words = [rnd.choice(("x1", "y22", "other", w)) if rnd.random() < 0.15 else w for w in words]
            lines.insert(rnd.randrange(len(lines)), " ".join(words))
        given.append("\n".join(lines))
    gone = plain_places(given, 3)
    left = ["\n".join(s for j, s in enumerate(t.split("\n")) if (i, j) not in gone) for i, t in enumerate(given)]
    assert 20 < len(gone) < 120 and texts_left(spark, given) == left
