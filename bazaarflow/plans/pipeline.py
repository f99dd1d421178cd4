"""The batch build: raw exports to raw tables, staging tables and SQL views.

Every write replaces its table, so a build stopped at any point and started
again from the beginning ends with the same tables.  Row counts are returned
as lazy aggregates over the stored tables, never collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.plans import cohorts, funnel, revenue, sellers
from bazaarflow.plans.model import STAGED_TABLES, Staged
from bazaarflow.operators.dedup import ROW_ORDER_COLUMNS
from bazaarflow.sources.exports import RAW_TABLES, Exports, missing_exports, read_export
from bazaarflow.sources.warehouse import read_table, write_table

VIEW_PREFIX = "v_"

# The eleven views in dependency order: each appears after the views it uses.
VIEW_NAMES = (
    "order_revenue",
    "monthly_revenue_by_category",
    "regional_analysis",
    "seller_order_facts",
    "seller_performance",
    "delivery_delay_vs_review",
    "order_funnel_stages",
    "funnel_summary",
    "customer_first_order",
    "customer_cohort",
    "cohort_repeat_rate",
)


class MissingExportsError(FileNotFoundError):
    """Raised before anything is written when raw exports are absent."""


def _counts(spark: SparkSession, objects: list[tuple[str, str, DataFrame]]) -> DataFrame:
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("object"), F.lit(kind).alias("kind"), "row_count"
        )
        for name, kind, df in objects
    ]
    return reduce(DataFrame.unionByName, frames)


def _land(spark: SparkSession, source_dir: str, root: str) -> None:
    """Write the nine raw exports unchanged as raw tables under ``root``.

    All inputs are checked first; if an export or a required column is absent,
    an error names it and nothing is written.
    """
    missing = missing_exports(spark, source_dir)
    if missing:
        raise MissingExportsError("missing raw exports: " + ", ".join(missing))
    exports = {table: read_export(spark, source_dir, table) for table in RAW_TABLES}
    for table, rows in exports.items():
        write_table(rows.drop(*ROW_ORDER_COLUMNS), root, f"raw/{table}")


def ingest(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Land the nine raw exports as raw tables under ``root``; returns (table_name, row_count)."""
    _land(spark, source_dir, root)
    return _counts(spark, [(t, "raw", read_table(spark, root, f"raw/{t}")) for t in RAW_TABLES]).select(
        F.col("object").alias("table_name"), "row_count"
    )


def ingest_columns(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Land the nine raw exports as ``ingest`` does; returns (table_name, column_name, row_count, missing).

    ``missing`` counts the column's NULLs.  One pass per table counts all its
    columns, extra ones included.
    """
    _land(spark, source_dir, root)

    def columns(table: str) -> DataFrame:
        rows = read_table(spark, root, f"raw/{table}")
        counts = rows.agg(F.count(F.lit(1)).alias("rows"), F.array(*(F.count(F.col(f"`{c}`")) for c in rows.columns)).alias("filled"))
        names = F.array(*map(F.lit, rows.columns))
        return counts.select("rows", F.inline(F.arrays_zip(names.alias("column_name"), F.col("filled").alias("filled")))).select(
            F.lit(table).alias("table_name"), "column_name", F.col("rows").alias("row_count"), (F.col("rows") - F.col("filled")).alias("missing")
        )

    return reduce(DataFrame.unionByName, map(columns, RAW_TABLES))


def stage_all(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Clean the raw exports and write the eight staging tables under ``root``.

    Rows are taken from the exports rather than from landed copies, whose
    files needn't keep the exports' row order, and the first row of a key
    counts.  Returns (table_name, row_count) of the written stg_ tables.
    """
    staged = Staged.from_raw(Exports(spark, source_dir))
    for short, name in STAGED_TABLES.items():
        write_table(getattr(staged, short), root, name)
    return _counts(
        spark, [(name, "staging", read_table(spark, root, name)) for name in STAGED_TABLES.values()]
    ).select(F.col("object").alias("table_name"), "row_count")


def analytic_views(t: Staged) -> dict[str, DataFrame]:
    """The eleven views over one bundle of staged tables, by name."""
    v1 = revenue.order_revenue(t)
    v4 = sellers.seller_order_facts(t)
    v7 = funnel.order_funnel_stages(t, v1)
    v9 = cohorts.customer_first_order(t, v1)
    v10 = cohorts.customer_cohort(t, v1)
    return {
        "order_revenue": v1,
        "monthly_revenue_by_category": revenue.monthly_revenue_by_category(v1),
        "regional_analysis": revenue.regional_analysis(t),
        "seller_order_facts": v4,
        "seller_performance": sellers.seller_performance(v4, stored=False),
        "delivery_delay_vs_review": sellers.delivery_delay_vs_review(t),
        "order_funnel_stages": funnel.public(v7),
        "funnel_summary": funnel.funnel_summary(v7),
        "customer_first_order": v9,
        "customer_cohort": v10,
        "cohort_repeat_rate": cohorts.cohort_repeat_rate(v10),
    }


def register_views(spark: SparkSession, t: Staged) -> DataFrame:
    """Create or replace the eleven v_ temporary views, in dependency order.

    Nothing is computed.  Returns the view names, sorted.
    """
    views = analytic_views(t)
    for name in VIEW_NAMES:
        views[name].createOrReplaceTempView(VIEW_PREFIX + name)
    names = sorted(VIEW_PREFIX + n for n in VIEW_NAMES)
    return spark.createDataFrame([(n,) for n in names], "view_name string").orderBy("view_name")


def rebuild(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Ingest, stage and register views; row counts of all 28 stored objects.

    Missing inputs fail the build before anything is written.
    """
    ingest(spark, source_dir, root)
    stage_all(spark, source_dir, root)
    staged = Staged.from_warehouse(spark, root)
    register_views(spark, staged)
    objects = [(t, "raw", read_table(spark, root, f"raw/{t}")) for t in RAW_TABLES]
    objects += [(name, "staging", read_table(spark, root, name)) for name in STAGED_TABLES.values()]
    objects += [(VIEW_PREFIX + n, "view", spark.table(VIEW_PREFIX + n)) for n in VIEW_NAMES]
    return _counts(spark, objects)


__all__ = [
    "VIEW_NAMES",
    "MissingExportsError",
    "analytic_views",
    "ingest",
    "ingest_columns",
    "rebuild",
    "register_views",
    "stage_all",
]


# Reference SQL (DuckDB) over the raw exports ----------------------------------


def _all_views_sql(body: str) -> str:
    from bazaarflow.plans.cohorts import COHORT_CTES
    from bazaarflow.plans.funnel import FUNNEL_CTES, FUNNEL_SUMMARY_COLUMNS_SQL
    from bazaarflow.plans.revenue import REVENUE_CTES
    from bazaarflow.plans.sellers import SELLER_CTES
    from bazaarflow.plans.staging import STAGING_SQL

    summary = f""",
v_order_funnel_stages AS (SELECT * FROM funnel_rows),
v_funnel_summary AS (SELECT {FUNNEL_SUMMARY_COLUMNS_SQL} FROM funnel_rows)
"""
    return STAGING_SQL + REVENUE_CTES + SELLER_CTES + FUNNEL_CTES + COHORT_CTES + summary + body


def _count_rows(objects: list[tuple[str, str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS object, '{kind}' AS kind, (SELECT count(*) FROM {source}) AS row_count"
        for name, kind, source in objects
    )


_RAW_OBJECTS = [(t, "raw", t) for t in RAW_TABLES]
_STAGED_OBJECTS = [(name, "staging", name) for name in STAGED_TABLES.values()]
_VIEW_OBJECTS = [(VIEW_PREFIX + n, "view", VIEW_PREFIX + n) for n in VIEW_NAMES]

INGEST_RAW_EXPORTS_SQL = (
    f"SELECT object AS table_name, row_count FROM ({_count_rows(_RAW_OBJECTS)})"
)
STAGE_ALL_TABLES_SQL = _all_views_sql(
    f"SELECT object AS table_name, row_count FROM ({_count_rows(_STAGED_OBJECTS)})"
)
REBUILD_WAREHOUSE_SQL = _all_views_sql(_count_rows(_RAW_OBJECTS + _STAGED_OBJECTS + _VIEW_OBJECTS))
REGISTER_ANALYTIC_VIEWS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{VIEW_PREFIX}{n}')" for n in sorted(VIEW_NAMES)
) + ") AS v(view_name) ORDER BY view_name"
