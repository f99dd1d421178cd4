"""Mix the sources of a corpus to target weights by replicating documents.

Every document gets a number of copies from a Poisson distribution whose mean
is its source's repetition rate, so a source's expected share of the text is
its target weight.  The number follows from a hash of the document by
inverting the distribution: it needs no random state, and a lost task draws
the same again.  Copies are then dealt over all partitions and ordered in
each by hash, a global shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from bazaarflow.sources.warehouse import materialize

#: Means above this are drawn as sums, because exp(-mean) would lose its digits.
LARGEST_MEAN = 32.0
#: Target weights grow as this power of a source's share of the text, which lifts small sources.
TEMPERATURE = 0.7


def invert_poisson(chance: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """The smallest k whose Poisson probability of at most k exceeds ``chance``."""
    term = np.exp(-mean)
    below, found = term.copy(), np.zeros(len(mean), np.int64)
    left = np.flatnonzero(chance >= below)
    k = 0
    while len(left):
        k += 1
        term[left] *= mean[left] / k
        below[left] += term[left]
        found[left] = k
        # beyond the mean, a term that no longer moves the sum ends the search
        moving = (term[left] > 1e-18) | (k < mean[left])
        left = left[(chance[left] >= below[left]) & moving]
    return found


def poisson_counts(key: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """A Poisson number for each hashed key; the same key and mean give the same number."""
    mean = np.nan_to_num(np.asarray(mean, float))
    parts = np.maximum(1, np.ceil(mean / LARGEST_MEAN)).astype(np.int64)
    row = np.repeat(np.arange(len(mean)), parts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
    mixed = key.astype(np.int64).view(np.uint64)[row] + (nth.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    chance = (mixed >> np.uint64(11)).astype(float) / 2**53
    return np.bincount(row, invert_poisson(chance, (mean / parts)[row]), len(mean)).astype(np.int64)


@F.pandas_udf(LongType())
def _copies(key: pd.Series, mean: pd.Series) -> pd.Series:
    return pd.Series(poisson_counts(key.to_numpy(), mean.to_numpy()))


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``(source, rate)``: how often a source's documents occur on average in the mix.

    ``weights`` are target shares of the text by source and need not sum to 1;
    sources without one are left out.  Without ``weights``, each source's is
    its present share to the power ``TEMPERATURE``.  The mix is as long as
    ``docs`` on average.  NULL is a source like any other; a source without
    text keeps the rate 1.
    """
    sizes = materialize(docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size")))
    if weights is None:
        target = F.pow(F.col("size"), F.lit(TEMPERATURE))
    else:
        target = F.lit(0.0)
        for source, weight in weights.items():
            target = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(weight))).otherwise(target)
    aimed = sizes.withColumn("target", F.when(F.col("size") > 0, target).otherwise(0.0))
    whole = aimed.agg(F.sum("size").alias("all_size"), F.sum("target").alias("all_target"))
    rate = F.coalesce(F.try_divide("target", "all_target") * F.try_divide("all_size", "size"), F.lit(0.0))
    return aimed.crossJoin(F.broadcast(whole)).select(
        "source", F.when(F.col("size") > 0, rate).otherwise(1.0).alias("rate")
    )


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``docs(doc_id, text, source, ...)`` as often as the target weights ask, shuffled.

    A row may be left out or occur several times; copies are equal in all
    columns.  The draw depends on ``doc_id``, the text and ``seed``, so rows
    that repeat both are drawn alike.  An empty table stays empty.
    """
    rates = materialize(repetition_rates(docs, weights))
    rates = rates.select(F.col("source").alias("_source"), F.col("rate").alias("_rate"))
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    counted = (
        docs.join(rates, docs["source"].eqNullSafe(rates["_source"]))
        .withColumn("_key", key)
        .withColumn("_copies", _copies("_key", "_rate"))
        .filter(F.col("_copies") > 0)
    )
    copied = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    place = F.xxhash64("_key", "_copy")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        copied.withColumn("_place", place)
        .repartition(partitions, "_place")
        .sortWithinPartitions("_place")
        .select(*docs.columns)
    )
