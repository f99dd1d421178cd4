"""Filter documents by quality rules that vote, weighted by how far they can be trusted.

Dropping a document as soon as one rule objects treats a weak rule like a
sure one.  Here each rule votes for a document, against it, or abstains.
Expectation-maximisation estimates, without labels, how often each rule is
right: it alternates between the chance that each combination of votes
belongs to a good document and the rules' agreement with those chances.  A
document stays if it is more likely good than not.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarflow.llm.text_statistics import statistics_of
from bazaarflow.sources.warehouse import materialize

#: Texts with fewer words, or with a larger share of words in repeated passages, fail outright.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rules() -> dict[str, tuple[Column, Column]]:
    """Each rule's conditions for a vote against a text and for a vote for it; else it abstains."""
    symbols, upper = _share("n_symbols", "n_words"), _share("n_upper", "n_letters")
    letters, repeats = _share("n_letters", "word_chars"), _share("n_repeat_words", "n_words")
    lines, length = _share("n_dup_lines", "n_lines"), _share("word_chars", "n_words")
    ends, marks = _share("n_ends", "n_words"), _share("n_marks", "n_words")
    distinct = _share("n_distinct_words", "n_words")
    return {
        "symbols": (symbols > 0.1, symbols < 0.02),
        "capitals": (upper > 0.3, upper < 0.15),
        "letters": (letters < 0.75, letters > 0.9),
        "repeated_passages": (repeats > 0.1, repeats < 0.02),
        "repeated_lines": (lines > 0.3, (lines == 0) & (F.col("n_lines") > 2)),
        "word_length": ((length < 2) | (length > 15), (length > 3) & (length < 11)),
        "sentences": ((ends == 0) & (F.col("n_words") > 50), (ends > 0.02) & (ends < 0.35)),
        "exclamations": (marks > 0.15, marks < 0.03),
        "vocabulary": (distinct < 0.15, distinct > 0.3),
    }


def votes() -> Column:
    """One -1, 0 or 1 per rule."""
    return F.array(*(F.when(bad, -1).when(good, 1).otherwise(0) for bad, good in rules().values()))


def failed() -> Column:
    """Whether a text fails outright, whatever the rules say."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


@dataclass
class RuleModel:
    """Log odds of a good document before any vote, and what each rule's -1, 0 or 1 adds to them."""

    prior: float
    weights: list[tuple[float, float, float]]

    def probability(self, vote: Column) -> Column:
        """The chance that a document with these votes is good."""
        terms = (
            F.when(vote[i] < 0, F.lit(against)).when(vote[i] > 0, F.lit(for_)).otherwise(F.lit(silent))
            for i, (against, silent, for_) in enumerate(self.weights)
        )
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(self.prior))))


#: How often a rule is expected to object, abstain and approve, before any document is seen.
EXPECTED_ON_GOOD = (0.002, 0.3, 0.698)
EXPECTED_ON_BAD = (0.3, 0.3, 0.4)
#: The weight of those expectations, as a share of the documents.
EXPECTATION_WEIGHT = 0.01


def fit_votes(vote: np.ndarray, count: np.ndarray, rounds: int = 500) -> RuleModel:
    """Estimate the share of good documents and how each rule votes on good and on bad ones.

    ``vote`` has a row per combination of votes, ``count`` its documents.  A
    combination starts as good if no rule objects.  An approval never counts
    against a document, nor an objection for it, so the two kinds of document
    can't trade places.
    """
    cast = np.stack([vote < 0, vote == 0, vote > 0], axis=2).astype(float)
    good = np.where((vote < 0).any(1), 0.05, 0.95)
    held = EXPECTATION_WEIGHT * count.sum()
    prior, weight = 0.0, np.zeros(cast.shape[1:])
    for _ in range(rounds if len(vote) else 0):
        on_good = np.einsum("v,vrk->rk", good * count, cast) + held * np.array(EXPECTED_ON_GOOD)
        on_bad = np.einsum("v,vrk->rk", (1 - good) * count, cast) + held * np.array(EXPECTED_ON_BAD) / 10
        weight = np.log(on_good / on_good.sum(1, keepdims=True) / on_bad * on_bad.sum(1, keepdims=True))
        weight[:, 0], weight[:, 2] = np.minimum(weight[:, 0], 0), np.maximum(weight[:, 2], 0)
        share = (good @ count + 1) / (count.sum() + 2)
        prior = np.log(share / (1 - share))
        before, good = good, 1 / (1 + np.exp(-(prior + np.einsum("vrk,rk->v", cast, weight))))
        if np.abs(good - before).max() < 1e-6:
            break
    return RuleModel(float(prior), [tuple(map(float, w)) for w in weight])


def fit_rules(statistics: DataFrame) -> RuleModel:
    """Fit the rules to all rows of ``statistics`` that don't fail outright.

    Rows are counted per combination of votes, so the driver receives at most
    twice three to the power of the number of rules, however many documents
    there are.  It leaves out those that fail: a filter before the counting
    would have the statistics taken twice.
    """
    groups = statistics.groupBy(failed().alias("failed"), votes().alias("vote")).agg(F.count(F.lit(1)).alias("n"))
    seen = [r for r in groups.collect() if not r.failed]
    vote = np.array([r.vote for r in seen], float).reshape(len(seen), len(rules()))
    return fit_votes(vote, np.array([r.n for r in seen], float))


def _verdict(df: DataFrame, model: RuleModel) -> DataFrame:
    return (
        df.withColumn("base_failed", failed())
        .withColumn("good_probability", model.probability(votes()))
        .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= 0.5))
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text's statistics, ``base_failed``, ``good_probability`` and ``kept`` per row.

    NULL and empty texts have no words and fail.  Repeated rows and rows
    without ``doc_id`` are judged like any others; other columns are ignored;
    an empty table gives an empty result.
    """
    found = materialize(docs.select("doc_id", statistics_of(F.col("text")).alias("s")).select("doc_id", "s.*"))
    return _verdict(found, fit_rules(found))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with their columns.

    The statistics are taken again beside each row, which costs less than
    moving the texts through a join and needs no unique key.
    """
    found = docs.select(statistics_of(F.col("text")).alias("s")).select("s.*")
    model = fit_rules(found)
    row = docs.select(F.struct(*docs.columns).alias("_row"), statistics_of(F.col("text")).alias("_s"))
    return _verdict(row.select("_row", "_s.*"), model).filter("kept").select("_row.*")
