"""Show how filters interact: what each one removes under every order of applying them.

A filter's own count says little, because an earlier filter may already have
removed the same documents.  Documents are counted per cell: a part of the
corpus and the filters that they fail.  Each cell folds over the array of all
orders, which finds the step that removes it, and the cells' counts are summed
element by element.  So the work after the counting doesn't grow with the
documents.
"""

from __future__ import annotations

from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A text needs so many words,
MIN_WORDS = 100
#: such a share of distinct ones,
MIN_DISTINCT_PERCENT = 80
#: at most such a share of capitals,
MAX_CAPITAL_PERCENT = 10
#: and none of these characters.
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CONTINUATION = bytes(range(0x80, 0xC0))
#: The filters by letter: short, repetitive, capitals, symbols, copy of an earlier text.
FILTERS = "ABCDE"
COPY = "E"


def failed_by_text(text: bytes | None) -> str:
    """The letters of the filters that a UTF-8 text fails by itself; NULL counts as empty."""
    text = text or b""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    chars = len(text.translate(None, CONTINUATION))
    fails = {
        "A": len(words) < MIN_WORDS,
        "B": 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        "C": 100 * capitals > MAX_CAPITAL_PERCENT * chars,
        "D": len(text.translate(None, SYMBOLS)) < len(text),
    }
    return "".join(letter for letter, failed in fails.items() if failed)


@F.pandas_udf(T.StringType())
def _failed(texts: pd.Series) -> pd.Series:
    return pd.Series([failed_by_text(text) for text in texts], dtype="object")


def filter_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, fails, n, good, toxic)``: documents per language and set of failed filters.

    A copy fails ``COPY`` unless it has the smallest ``doc_id`` of its text.
    Copies are counted per text before they meet, so a text that a large share
    of the rows has costs no more than any other.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    judged = docs.select(
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        _failed(F.col("text").cast("binary")).alias("fails"),
    )
    same = (
        judged.join(marks, "doc_id", "left")
        .groupBy("digest", "part", "fails", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_id"))
    )
    earliest = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("first_id").asc_nulls_last()))
    firsts = F.when(F.col("earliest") == 1, 1).otherwise(0)
    split = F.array(
        F.struct("fails", firsts.cast("long").alias("n")),
        F.struct(F.concat("fails", F.lit(COPY)).alias("fails"), (F.col("n") - firsts).alias("n")),
    )
    return (
        same.withColumn("earliest", earliest)
        .select("part", "good", "toxic", F.inline(split))
        .groupBy("part", "fails")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    )


def order_effects(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Per part, order of the ``filters`` and step: what that step does to ``filter_cells``.

    ``kept`` documents are left after the step and ``removed`` ones go in it;
    ``redundant`` ones would have, but an earlier step took them.
    ``unique_fails`` fail this filter alone.  ``good_lost`` and ``toxic_lost``
    are the labelled ones among the removed.  ``shapley`` is what the step's
    filter removes, summed over all orders.
    """
    steps = F.sequence(F.lit(1), F.lit(len(filters)))
    orders = F.lit(["".join(order) for order in permutations(filters)])

    def effects(order: Column) -> Column:
        def fails(step: Column) -> Column:
            return F.col("fails").contains(F.substring(order, step, F.lit(1)))

        # the step that removes the cell; beyond the last one if none does
        end = F.lit(len(filters) + 1)
        gone = F.aggregate(steps, end, lambda found, step: F.when((found == end) & fails(step), step).otherwise(found))

        def effect(step: Column) -> Column:
            def counted(of: str, where: Column, name: str) -> Column:
                return F.when(where, F.col(of)).otherwise(0).alias(name)

            return F.struct(
                order.alias("filter_order"),
                step.alias("step"),
                counted("n", step < gone, "kept"),
                counted("n", step == gone, "removed"),
                counted("n", (step > gone) & fails(step), "redundant"),
                counted("n", F.col("fails") == F.substring(order, step, F.lit(1)), "unique_fails"),
                counted("good", step == gone, "good_lost"),
                counted("toxic", step == gone, "toxic_lost"),
            )

        return F.transform(steps, effect)

    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    letter = F.expr("substring(filter_order, step, 1)")
    return (
        cells.select("part", F.inline(F.flatten(F.transform(orders, effects))))
        .groupBy("part", "filter_order", "step")
        .agg(*(F.sum(c).alias(c) for c in counts))
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``order_effects`` of the five filters over ``docs(doc_id, text, lang)``.

    ``labels(doc_id, quality, toxic)`` may cover some documents or none; one
    labelled twice counts as good or toxic if either row says so.  NULL texts
    are empty, a NULL language is the part ''.  Rows that repeat a ``doc_id``
    count as documents of their own, and those without one come last among
    their copies.  Other columns are ignored; an empty table gives an empty
    result.
    """
    return order_effects(filter_cells(docs, labels))
