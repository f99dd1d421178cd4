"""Ad hoc SQL over the staging tables and analytic views by name."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from bazaarflow.plans.model import STAGED_TABLES, Staged
from bazaarflow.plans.pipeline import register_views

#: Where the sellers of each quadrant sit.
SELLERS_BY_STATE = """
SELECT s.seller_state, p.quadrant, count(*) AS sellers, sum(p.revenue) AS revenue
FROM v_seller_performance p JOIN stg_sellers s ON s.seller_id = p.seller_id
GROUP BY s.seller_state, p.quadrant
"""


def register_tables(spark: SparkSession, t: Staged) -> None:
    """Name the eight staging tables (``stg_``) and eleven views (``v_``) for SQL; nothing is computed."""
    for short, name in STAGED_TABLES.items():
        getattr(t, short).createOrReplaceTempView(name)
    register_views(spark, t)


def run_sql(spark: SparkSession, t: Staged, query: str = SELLERS_BY_STATE, args: Mapping[str, Any] | None = None) -> DataFrame:
    """The rows of ``query`` over the staging tables and views of ``t``.

    ``args`` fill the query's ``:name`` markers.  They are bound as values
    after parsing, so no text in them can change the query.  An unknown table
    or column raises an error that names it.
    """
    register_tables(spark, t)
    return spark.sql(query, dict(args or {}))


def _sellers_by_state_sql() -> str:
    from bazaarflow.plans.sellers import SELLER_CTES
    from bazaarflow.plans.staging import STAGING_SQL

    return STAGING_SQL + SELLER_CTES + SELLERS_BY_STATE


RUN_SQL_SQL = _sellers_by_state_sql()
