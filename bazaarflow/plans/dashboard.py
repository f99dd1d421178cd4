"""What readers of the dashboard and of the one-page summary get: stored panel tables, and every figure in one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.functions import month_label
from bazaarflow.plans import cohorts, funnel, revenue, sellers, stats
from bazaarflow.plans.model import Staged
from bazaarflow.sources.warehouse import materialize, read_table, write_table

#: The panels' tables and the column that tells their size in the report.
PANEL_TOTALS = {
    "revenue_trend": "gmv",
    "purchase_funnel": "placed",
    "cohort_retention": "cohort_size",
    "delivery_review": "orders",
    "seller_segmentation": "revenue",
}


def panel_tables(t: Staged) -> dict[str, DataFrame]:
    """One table per dashboard panel, with a row for every choice that the panel's filters offer.

    They hold sums and counts where a filter may combine rows.
    """
    v1 = materialize(revenue.order_revenue(t))
    month = month_label("order_purchase_timestamp").alias("purchase_month")
    stages = (F.sum(stage).cast("long").alias(stage) for stage in funnel.STAGES)
    return {
        "revenue_trend": revenue.monthly_revenue_by_region(v1),
        "purchase_funnel": funnel.order_funnel_stages(t, v1).groupBy(month, "category").agg(*stages),
        "cohort_retention": cohorts.cohort_repeat_rate(cohorts.customer_cohort(t, v1)),
        "delivery_review": sellers.delay_score_totals(t),
        "seller_segmentation": sellers.seller_performance(sellers.seller_order_facts(t)),
    }


def publish_panels(spark: SparkSession, t: Staged, root: str) -> DataFrame:
    """Store the panel tables under ``root``, replacing earlier ones; returns (panel, row_count, total)."""
    for name, table in panel_tables(t).items():
        write_table(table, root, f"panels/{name}")

    def report(name: str, column: str) -> DataFrame:
        total = F.coalesce(F.sum(F.col(column).cast("decimal(28,2)")), F.lit(0)).cast("decimal(38,2)")
        rows = read_table(spark, root, f"panels/{name}").agg(F.count(F.lit(1)).alias("row_count"), total.alias("total"))
        return rows.select(F.lit(name).alias("panel"), "row_count", "total")

    return reduce(DataFrame.unionByName, (report(*panel) for panel in PANEL_TOTALS.items()))


def insight_summary(spark: SparkSession, t: Staged, min_effect: float) -> DataFrame:
    """Every figure of the one-page summary: ``(figure, segment, value)``.

    ``segment`` tells which bucket, quadrant, category, state or pair of states
    a figure is of, '' if it is of the whole marketplace.  The cleaned tables,
    revenue rows, people and regions are computed once and shared.
    """
    t = t.stored(
        order_items=("order_id", "product_id", "seller_id", "price", "freight_value"),
        customers=("customer_id", "customer_unique_id", "customer_state"),
        products=("product_id", "product_category_name_english"),
        order_reviews=("order_id", "review_score", "review_creation_date"),
    )
    v1 = materialize(revenue.order_revenue(t))
    people = materialize(cohorts.customer_cohort(t, v1))
    regions = materialize(revenue.regional_analysis(t))
    costliest = materialize(revenue.costliest_regions(regions))
    busiest = revenue.regions_by_volume(regions).limit(1)
    speed = costliest.select("customer_state", "avg_delivery_days").unionByName(busiest.select("customer_state", "avg_delivery_days"))
    pair = stats.state_delivery_experiment(t, regions, min_effect)
    everything = F.lit("")

    def figures(df: DataFrame, segment: Column, **columns: str) -> DataFrame:
        named = F.array(*(F.struct(F.lit(n).alias("figure"), F.col(c).cast("double").alias("value")) for n, c in columns.items()))
        return df.select(segment.alias("segment"), F.inline(named)).select("figure", "segment", "value")

    def rows(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows"))

    funnel_steps = ("pct_approved", "pct_shipped_of_approved", "pct_delivered_of_shipped")
    quadrants = ("sellers", "mean_revenue", "mean_late_delivery_rate")
    tests = ("p_value", "ci_low", "ci_high")
    return reduce(
        DataFrame.unionByName,
        (
            figures(rows(t.orders), everything, orders="rows"),
            figures(rows(t.order_items), everything, order_lines="rows"),
            figures(sellers.delivery_delay_vs_review(t), F.col("delay_bucket"), avg_review_score="avg_review_score"),
            figures(funnel.funnel_summary(funnel.order_funnel_stages(t, v1)), everything, **{c: c for c in funnel_steps}),
            figures(
                sellers.quadrant_profile(sellers.seller_performance(sellers.seller_order_facts(t))),
                F.col("quadrant"),
                **{c: c for c in quadrants},
            ),
            figures(cohorts.overall_repeat_rate(people), everything, repeat_rate_pct="repeat_rate_pct"),
            figures(cohorts.repeat_rate_by_category(people), F.col("first_order_category"), repeat_rate="repeat_rate"),
            figures(stats.logit_fit_stats(spark, stats.fit_repeat_logit(people)), everything, pseudo_r2="pseudo_r2"),
            figures(costliest, F.col("customer_state"), freight_ratio="freight_ratio"),
            figures(speed.distinct(), F.col("customer_state"), avg_delivery_days="avg_delivery_days"),
            figures(pair, F.concat_ws("/", "control", "treatment"), **{c: c for c in tests}),
        ),
    )
