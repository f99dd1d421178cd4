"""Score documents for quality from preferences between pairs of them.

A Bradley-Terry model says that of two documents, the one with the higher
score is preferred with the logistic chance of the scores' difference.  Each
pair of a good and a bad labelled document is such a preference, so the
weights of a score that is linear in a text's features follow from logistic
loss on the pair's feature differences.  The share of bad labels then picks
the quantile of the scores below which a document counts as bad.

All such pairs count, yet none is formed: how likely a pair is preferred
depends on the two scores alone, so documents with nearly the same score are
added up first, and the totals are paired.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarflow.llm.text_statistics import statistics_of
from bazaarflow.operators import exact_quantiles
from bazaarflow.sources.warehouse import materialize

#: The score from which on a document counts as good.
THRESHOLD = 0.3
#: Documents whose scores lie in the same interval of this width are paired as one while fitting.
CELL = 1 / 32
#: Weight decay, as a share of the loss of one pair.
PENALTY = 1e-3
FEATURES = 12


def features() -> Column:
    """What a score is made of, from the columns of ``text_statistics``.

    Shares are stretched near 0, where texts differ most.
    """

    def share(part: str, whole: str, stretch: int = 20) -> Column:
        return F.log1p(stretch * F.col(part) / F.greatest(F.col(whole), F.lit(1)))

    return F.array(
        F.log1p("n_words"),
        (F.col("n_words") < 5).cast("double"),
        share("word_chars", "n_words", 1),
        share("n_symbols", "n_words"),
        share("n_upper", "n_letters"),
        share("n_letters", "word_chars", 1),
        share("n_digits", "word_chars"),
        share("n_dup_lines", "n_lines"),
        share("n_repeat_words", "n_words"),
        share("n_distinct_words", "n_words", 1),
        share("n_ends", "n_words"),
        share("n_marks", "n_words"),
    )


@dataclass
class ScoreModel:
    """Weights of the features, and the preference score that maps to ``THRESHOLD``."""

    weights: list[float]
    cut: float

    def score(self, feature: Column) -> Column:
        """A value from 0 to 1 that grows with the preference for a document."""
        return 1 / (1 + F.exp(F.lit(self.cut - np.log(THRESHOLD / (1 - THRESHOLD))) - preference(feature, self.weights)))


def preference(feature: Column, weights: list[float]) -> Column:
    """The weighted sum of the features."""
    products = F.zip_with(feature, F.array(*map(F.lit, weights)), lambda x, w: x * w)
    return F.aggregate(products, F.lit(0.0), lambda a, x: a + x)


def likeliest_weights(totals: Callable[[np.ndarray], np.ndarray], spread: np.ndarray) -> np.ndarray:
    """The weights under which all pairs of a good and a bad document are likeliest, by Newton's method.

    ``totals(weights)`` gives a row per kind and ``CELL`` of scores: 1 if good
    and 0 if bad, the number of documents, and their sums of each feature and
    of each product of two, in the order of ``np.triu_indices``.  ``spread``
    has the features' standard deviations; weights decay in these units.
    """
    width, unit = len(spread), np.where(spread > 1e-9, spread, 1.0)
    weight = np.zeros(width)
    row, column = np.triu_indices(width)
    for _ in range(50):
        cells = totals(weight / unit)
        number, first, second = cells[:, 1], cells[:, 2 : 2 + width] / unit, np.zeros((len(cells), width, width))
        second[:, row, column] = second[:, column, row] = cells[:, 2 + width :] / (unit[row] * unit[column])
        good = cells[:, 0] == 1
        score = first @ weight / number
        wrong = 1 / (1 + np.exp(np.clip(score[good][:, None] - score[~good], -500, 500)))
        doubt = wrong * (1 - wrong)
        pairs = number[good].sum() * number[~good].sum()
        across = first[good].T @ doubt @ first[~good]
        of_good, of_bad = doubt @ number[~good], number[good] @ doubt
        within = np.tensordot(of_good, second[good], 1) + np.tensordot(of_bad, second[~good], 1)
        slope = (wrong @ number[~good]) @ first[good] - (number[good] @ wrong) @ first[~good]
        # scores differ a little inside a cell, and features with them
        inside = second @ weight - score[:, None] * first
        slope -= of_good @ inside[good] + of_bad @ inside[~good]
        curve = (within - across - across.T) / pairs + PENALTY * np.eye(width)
        step = np.linalg.solve(curve, slope / pairs - PENALTY * weight)
        weight = weight + step
        if np.abs(step).max() < 1e-4 * np.abs(weight).max() + 1e-9:
            break
    return weight / unit


def one_sided(width: int, good: bool) -> ScoreModel:
    """The model without any preference: every document scores on the side of the only kind."""
    return ScoreModel([0.0] * width, -1.0 if good else 1.0)


def fit_preferences(feature: np.ndarray, good: np.ndarray) -> ScoreModel:
    """Learn from the features of documents held in memory and whether each is good.

    With labels of one kind only there is no preference: every document then
    scores on the side of that kind.
    """
    if not good.any() or good.all():
        return one_sided(feature.shape[1], good.any())
    row, column = np.triu_indices(feature.shape[1])
    summed = np.column_stack([np.ones(len(feature)), feature, feature[:, row] * feature[:, column]])

    def totals(weight: np.ndarray) -> np.ndarray:
        cell = np.column_stack([good, np.floor(feature @ weight / CELL)])
        cells, at = np.unique(cell, axis=0, return_inverse=True)
        sums = np.zeros((len(cells), summed.shape[1]))
        np.add.at(sums, at.ravel(), summed)
        return np.column_stack([cells[:, 0], sums])

    weight = likeliest_weights(totals, feature.std(0))
    return ScoreModel(weight.tolist(), float(np.quantile(feature @ weight, 1 - good.mean(), method="midpoint")))


def learn_preferences(labelled: DataFrame) -> ScoreModel:
    """``fit_preferences`` for a table ``(feature, good)`` of any size, every row of which counts.

    Each step is one aggregate over the table; only totals per ``CELL`` of
    scores reach the driver.
    """
    x = [F.col(f"x{i}") for i in range(FEATURES)]
    stored = materialize(labelled.select("good", *(F.col("feature")[i].alias(f"x{i}") for i in range(FEATURES))))
    rows, good, spread = stored.agg(F.count(F.lit(1)), F.count_if("good"), F.array(*map(F.stddev_pop, x))).first()
    if good in (0, rows):
        return one_sided(FEATURES, good > 0)
    sums = [F.sum(c) for c in (*x, *(x[i] * x[j] for i, j in zip(*np.triu_indices(FEATURES))))]

    def totals(weight: np.ndarray) -> np.ndarray:
        cell = F.floor(preference(F.array(*x), weight.tolist()) / CELL).alias("cell")
        cells = stored.groupBy(F.col("good").cast("int"), cell).agg(F.count(F.lit(1)), *sums)
        return np.array(cells.drop("cell").collect(), float)

    weights = likeliest_weights(totals, np.array(spread)).tolist()
    # the cut lies midway between the highest score that counts as bad and the next
    bad = rows - good
    scored = stored.select(preference(F.array(*x), weights).alias("score"))
    ends = exact_quantiles(scored, ["score"], [(bad - 1) / (rows - 1), bad / (rows - 1)]).first().score
    return ScoreModel(weights, sum(ends) / 2)


def score_documents(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``docs(doc_id, text)``.

    ``labels(doc_id, quality)`` mark documents as good (1) or bad (0); all of
    those for which ``learn_from``, a condition on ``doc_id``, holds are
    learned from.  NULL and empty texts have features like any others, so
    every row has a score.  Labels that are NULL or have no document are
    ignored, and repeated rows are scored as often as they occur.
    """
    stated = docs.select("doc_id", statistics_of(F.col("text")).alias("s")).select("doc_id", "s.*")
    known = materialize(stated.select("doc_id", features().alias("feature")))
    marked = labels.filter(F.col("quality").isNotNull() & learn_from).select("doc_id", (F.col("quality") == 1).alias("good"))
    model = learn_preferences(marked.join(known, "doc_id"))
    return known.select("doc_id", model.score(F.col("feature")).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
