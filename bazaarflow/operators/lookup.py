"""Dimension lookups with a default for missing keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.operators.dedup import dedup_by_key


def lookup_with_default(
    df: DataFrame,
    lookup: DataFrame,
    left_key: str,
    lookup_key: str,
    value: str,
    out: str,
    default: str = "unknown",
) -> DataFrame:
    """Left-join ``lookup`` on ``left_key = lookup_key`` and fill misses with ``default``.

    The lookup keeps its first row per key in file order, so a key listed twice
    never multiplies rows, and a NULL key never matches.  No broadcast is
    forced: Spark broadcasts the lookup only when its size estimate is under
    ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-plans
    with the measured size, so a dictionary that grows past the limit falls
    back to a shuffled join instead of overloading executors.
    """
    table = (
        dedup_by_key(lookup.filter(F.col(lookup_key).isNotNull()), [lookup_key])
        .select(F.col(lookup_key).alias("_lookup_key"), F.col(value).alias("_lookup_value"))
    )
    joined = df.join(table, df[left_key] == table["_lookup_key"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_lookup_value"), F.lit(default))).drop(
        "_lookup_key", "_lookup_value"
    )
