"""Reusable DataFrame operators: deduplication, lookups, collapsing, quantiles, ranking."""

from bazaarflow.operators.collapse import collapse_by_key
from bazaarflow.operators.dedup import (
    ROW_ORDER_COLUMNS,
    data_columns,
    dedup_by_key,
    dedup_rows,
    file_order,
    first_per_key,
    latest_per_key,
    with_row_order,
)
from bazaarflow.operators.lookup import lookup_with_default
from bazaarflow.operators.quantiles import approx_edges, assign_buckets, exact_edges, exact_quantiles, quantile_buckets

__all__ = [
    "ROW_ORDER_COLUMNS",
    "approx_edges",
    "assign_buckets",
    "collapse_by_key",
    "data_columns",
    "dedup_by_key",
    "dedup_rows",
    "exact_edges",
    "exact_quantiles",
    "file_order",
    "first_per_key",
    "latest_per_key",
    "lookup_with_default",
    "quantile_buckets",
    "with_row_order",
]
