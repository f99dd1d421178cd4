"""Joins that spare a large side its shuffle when the other side is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few bytes each that every executor can hold with ease.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(stored: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``stored`` with a broadcast hint if it was counted to hold at most ``rows`` short rows.

    A larger one comes back as it is and joins by a shuffle.
    """
    return F.broadcast(stored) if stored.count() <= rows else stored
