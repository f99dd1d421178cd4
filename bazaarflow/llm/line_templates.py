"""Drop sentences that are boilerplate: their template recurs across documents.

A fixed-depth tree sorts sentences by their number of words and then by their
leading words, with numbers generalised.  Within a leaf, a word that enough
documents have at the same place is part of the template and any other is a
variable field.  A sentence whose words are mostly template recurs and goes; a
line goes with its last sentence.

Short sentences recur by chance.  One goes with its neighbours in the line.  A
short line goes if many more documents have it.  A line of a single word stays.

Copies of a document, edited ones too, have most of their text in common, but
that isn't boilerplate.  So support is counted over families: a document
belongs to the family of another that holds most of its text.  What recurs
across families goes from all their documents, whatever share of the text it
is.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarflow.llm.joins import broadcast_if_small
from bazaarflow.sources.warehouse import materialize

#: Where one sentence of a line ends and the next begins.
SENTENCE_END = "(?<=[.!?]) "
#: Stands for that space while sentences are counted.
MARK, NO_MARK = "\x1f", "\x1e"
#: Leading words that lead to a leaf.
DEPTH = 3
#: Families that must share a word at its place.
MIN_DOCUMENTS = 3
#: The share of a sentence's words that must be template.
MIN_TEMPLATE = 0.8
#: Shorter sentences recur by chance.
MIN_WORDS = 5
#: The share of all documents that must have a short line.
SHORT_SHARE = 0.001
#: The share of a document's text that another must hold to be of its family.
FAMILY_SHARE = 0.4
#: Each doubles the length of a chain of copies of copies that leads to one family.
HOPS = 2


def _general(text: Column) -> Column:
    return F.regexp_replace(text, "[0-9]+", "0")


def _place(line: Column, at: Column) -> Column:
    """A sentence's place in its document as one number."""
    return F.shiftleft(line.cast("long"), 32) + at


def _sentences(docs: DataFrame) -> DataFrame:
    """``(_doc, length, place, short, sentence, leaf)`` of all sentences that can be boilerplate; words end at single spaces."""
    marked = F.replace("text", F.lit(MARK), F.lit(NO_MARK))
    for end in ".!?":
        marked = F.replace(marked, F.lit(f"{end} "), F.lit(f"{end}{MARK}"))
    n = F.length("sentence") - F.length(F.replace("sentence", F.lit(" "), F.lit(""))) + 1
    start = F.when(F.col("short"), F.col("sentence")).otherwise(F.substring_index("sentence", " ", DEPTH))
    return (
        docs.select(F.xxhash64("text").alias("_doc"), F.length("text").alias("length"), F.posexplode(F.split(marked, "\n")).alias("line", "parts"))
        .select("_doc", "length", "line", (~F.contains("parts", F.lit(MARK))).alias("alone"), F.posexplode(F.split("parts", MARK)).alias("at", "sentence"))
        .withColumn("n", n)
        .withColumn("short", F.col("n") < MIN_WORDS)
        .filter(~F.col("short") | (F.col("alone") & (F.col("n") > 1) & (F.trim("sentence") != "")))
        .select("_doc", "length", _place(F.col("line"), F.col("at")).alias("place"), "short", "sentence", F.xxhash64("short", "n", _general(start)).alias("leaf"))
    )


def _families(found: DataFrame) -> DataFrame:
    """``(_doc, family)`` of the documents that belong to another's family.

    Per leaf, one document stands for all that have it: the one whose text
    recurs most, such as the original among edited copies.  A document joins
    the one that stands for most of its text.
    """
    held = materialize(found.groupBy("_doc", "leaf").agg(F.max("size").alias("size"), F.max("length").alias("length")))
    spread = materialize(held.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")))
    recurs = (F.sum(F.col("size") * F.col("n")) / F.max("length")).alias("recurs")
    ranked = materialize(held.join(broadcast_if_small(spread), "leaf").groupBy("_doc").agg(recurs))
    ranked = held.join(broadcast_if_small(ranked), "_doc")
    heads = materialize(ranked.groupBy("leaf").agg(F.max_by("_doc", F.struct("recurs", "_doc")).alias("family")))
    joined = materialize(
        held.join(broadcast_if_small(heads), "leaf")
        .groupBy("_doc", "family")
        .agg(F.sum("size").alias("size"), F.max("length").alias("length"))
        .filter(F.col("size") >= FAMILY_SHARE * F.col("length"))
        .groupBy("_doc")
        .agg(F.max_by("family", F.struct("size", "family")).alias("family"))
        .filter(F.col("_doc") != F.col("family"))
    )
    for _ in range(HOPS):
        onward = joined.select(F.col("_doc").alias("family"), F.col("family").alias("next"))
        joined = materialize(
            joined.join(broadcast_if_small(onward), "family", "left").select("_doc", F.coalesce("next", "family").alias("family"))
        )
    return joined


def _templates(found: DataFrame, min_documents: int, least_short: int) -> DataFrame:
    """``(content)``: what is mostly template among the sentences found."""
    families = _families(found)
    seen = materialize(
        found.join(broadcast_if_small(families), "_doc", "left")
        .groupBy("content", F.coalesce("family", "_doc").alias("family"))
        .agg(F.first("leaf").alias("leaf"), F.first("short").alias("short"), F.first("words").alias("words"))
    )
    placed = seen.select("leaf", "short", "family", "content", F.size("words").alias("size"), F.posexplode("words").alias("at", "word"))
    constant = materialize(
        placed.groupBy("leaf", "short", "at", "word")
        .agg(F.count_distinct("family").alias("n"))
        .filter(F.col("n") >= F.when(F.col("short"), least_short).otherwise(min_documents))
        .select("leaf", "at", "word")
    )
    return materialize(
        placed.select("leaf", "content", "size", "at", "word")
        .distinct()
        .join(broadcast_if_small(constant), ["leaf", "at", "word"], "left_semi")
        .groupBy("content")
        .agg(F.count(F.lit(1)).alias("fixed"), F.first("size").alias("size"))
        .filter(F.col("fixed") >= MIN_TEMPLATE * F.col("size"))
        .select("content")
    )


def recurring_sentences(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, short_share: float = SHORT_SHARE) -> DataFrame:
    """``(_doc, place)``: the sentences to drop, by a hash of the text and by place."""
    least_short = max(2 * min_documents, ceil(short_share * docs.count()))
    sentences = _sentences(docs)
    leaves = materialize(
        sentences.groupBy("leaf", "short")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= F.when(F.col("short"), least_short).otherwise(min_documents))
        .select("leaf")
    )
    general = _general(F.col("sentence"))
    words = F.when(F.col("short"), F.array(F.hash(general))).otherwise(F.transform(F.split(general, " "), lambda w: F.hash(w)))
    found = materialize(
        sentences.join(broadcast_if_small(leaves), "leaf", "left_semi").select(
            "_doc", "length", "place", (F.length("sentence") + 1).alias("size"), "short", "leaf", words.alias("words")
        )
        .withColumn("content", F.xxhash64("leaf", "words"))
    )
    templates = _templates(found, min_documents, least_short)
    return found.join(broadcast_if_small(templates), "content", "left_semi").select("_doc", "place").distinct()


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, short_share: float = SHORT_SHARE) -> DataFrame:
    """``docs(doc_id, text, ...)`` without the sentences whose template recurs in ``min_documents`` unlike documents.

    Lines of two to four words go if a share of ``short_share`` of all
    documents has them (and twice ``min_documents`` at least): what is
    boilerplate among so short lines depends on how often they recur by
    chance, which grows with the corpus.  All rows and columns stay, only
    ``text`` changes.  NULL and empty texts stay as they are.  Rows equal in
    text count as one document and change alike.
    """
    dropped = materialize(
        recurring_sentences(docs, min_documents, short_share).groupBy("_doc").agg(F.collect_list("place").alias("_places"))
    )
    text = docs["text"]

    def left(line: Column, n: Column) -> Column:
        parts = F.split(line, SENTENCE_END)

        def gone(at: Column) -> Column:
            return F.array_contains("_places", _place(n, at))

        def stays(part: Column, at: Column) -> Column:
            short = F.size(F.split(part, " ")) < MIN_WORDS
            amid = ((at == 0) | gone(at - 1)) & ((at == F.size(parts) - 1) | gone(at + 1)) & (F.size(parts) > 1)
            return ~(gone(at) | (short & amid))

        return F.filter(parts, stays)

    lines = F.filter(F.transform(F.split(text, "\n"), left), lambda parts: F.size(parts) > 0)
    kept = F.array_join(F.transform(lines, lambda parts: F.array_join(parts, " ")), "\n")
    keyed = docs.select("*", F.xxhash64("text").alias("_doc"))
    loses = F.col("_places").isNotNull()
    return keyed.join(broadcast_if_small(dropped), "_doc", "left").select(
        *(F.when(loses, kept).otherwise(text).alias("text") if c == "text" else keyed[c] for c in docs.columns)
    )
