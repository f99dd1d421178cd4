"""Collapse many rows per key into one: means plus first non-NULL values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.operators.dedup import SOURCE_FILE, SOURCE_ROW, with_row_order


def collapse_by_key(
    df: DataFrame, key: str, mean_cols: Sequence[str], first_cols: Sequence[str]
) -> DataFrame:
    """One row per non-NULL ``key``: the mean of each ``mean_cols`` column and the
    first non-NULL value (in file order) of each ``first_cols`` column.

    A single aggregate with map-side partial aggregation: a key holding a
    large share of the rows is reduced inside every map task before the
    shuffle.  The first values may come from different rows.
    """
    ordered = with_row_order(df).filter(F.col(key).isNotNull())
    position = F.struct(F.col(SOURCE_FILE), F.col(SOURCE_ROW))
    aggs = [F.avg(c).alias(c) for c in mean_cols]
    aggs += [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), position)).alias(c) for c in first_cols]
    return ordered.groupBy(key).agg(*aggs)
