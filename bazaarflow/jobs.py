"""Runnable jobs: one function per published query, each taking ``(spark, source_dir)``.

``source_dir`` holds the nine raw exports (``<table>.parquet`` or
``<table>.csv``).  Analytic jobs clean what they need on the fly and return a
lazy DataFrame; nothing is collected.  Jobs that store tables (the warehouse
build, the quarantine and the streaming jobs) write under
:func:`bazaarflow.sources.job_root`, the session's shared checkpoint folder,
and return a DataFrame over what they stored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from bazaarflow.plans import (
    adhoc,
    categories,
    cohorts,
    dashboard,
    delivery,
    funnel,
    geo,
    payments,
    pipeline,
    quality,
    revenue,
    reviews,
    sellers,
    service,
    stats,
)
from bazaarflow.plans.model import STAGED_TABLES, Staged
from bazaarflow.sources.exports import RAW_TABLES, Exports, export_path, file_version, read_export_columns
from bazaarflow.sources.warehouse import job_root, read_table, write_table
from bazaarflow.streaming import revenue as live_revenue
from bazaarflow.streaming import staging as live_staging

# Practical threshold of the delivery experiment: one day faster is worth shipping.
DEFAULT_MIN_EFFECT_DAYS = 1.0


def _staged(spark: SparkSession, source_dir: str) -> Staged:
    return Staged.from_exports(spark, source_dir)


# Build -----------------------------------------------------------------------------


def validate_raw_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that every export has the columns staging needs; fail naming every absent one."""
    present = {t: read_export_columns(spark, source_dir, t) for t in RAW_TABLES if export_path(spark, source_dir, t)}
    return quality.schema_report(spark, present)


def ingest_raw_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the nine exports as raw tables; rows per table."""
    return pipeline.ingest(spark, source_dir, job_root(spark, "ingest_raw_exports", source_dir))


def stage_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the exports and write the eight staging tables; rows per staging table."""
    root = job_root(spark, "stage_all_tables", source_dir)
    return pipeline.stage_all(spark, source_dir, root)


def register_analytic_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the eleven v_ views over the staged exports; their names."""
    return pipeline.register_views(spark, _staged(spark, source_dir))


def rebuild_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw tables, staging tables and views, end to end; rows of all 28 objects."""
    return pipeline.rebuild(spark, source_dir, job_root(spark, "rebuild_warehouse", source_dir))


def run_sql(
    spark: SparkSession, source_dir: str, query: str = adhoc.SELLERS_BY_STATE, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Any SQL over the staged tables (``stg_``) and views (``v_``); by default, sellers per state and quadrant.

    ``args`` fill the query's ``:name`` markers, always as values.
    """
    return adhoc.run_sql(spark, _staged(spark, source_dir), query, args)


def publish_dashboard_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a table for each dashboard panel; their rows and totals."""
    return dashboard.publish_panels(spark, _staged(spark, source_dir), job_root(spark, "publish_dashboard_tables", source_dir))


def insight_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every figure of the one-page summary, recomputed."""
    return dashboard.insight_summary(spark, _staged(spark, source_dir), DEFAULT_MIN_EFFECT_DAYS)


# Staging ---------------------------------------------------------------------------


def stage_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).orders


def stage_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).order_items


def stage_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).customers


def stage_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).sellers


def stage_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).products


def stage_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).order_payments


def stage_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).order_reviews


def stage_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).geolocation


# Revenue ---------------------------------------------------------------------------


def order_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.order_revenue(_staged(spark, source_dir))


def monthly_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.monthly_revenue_by_category(order_revenue(spark, source_dir))


def monthly_revenue_by_region(spark: SparkSession, source_dir: str, states: Sequence[str] | None = None) -> DataFrame:
    return revenue.monthly_revenue_by_region(order_revenue(spark, source_dir), states)


def regional_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.regional_analysis(_staged(spark, source_dir))


def top_category_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.top_category_trend(monthly_revenue_by_category(spark, source_dir))


def category_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.category_growth(monthly_revenue_by_category(spark, source_dir))


def category_growth_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each category's growth comes from the market, its share of orders and dearer orders."""
    return categories.category_growth_causes(order_revenue(spark, source_dir))


def categories_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of categories that the same people buy unusually often."""
    return categories.categories_bought_together(order_revenue(spark, source_dir))


def category_movers(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.category_movers(category_growth(spark, source_dir))


def regions_by_volume(spark: SparkSession, source_dir: str, min_orders: int = 0) -> DataFrame:
    return revenue.regions_by_volume(regional_analysis(spark, source_dir), min_orders)


def costliest_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.costliest_regions(regional_analysis(spark, source_dir))


def revenue_trend(spark: SparkSession, source_dir: str, categories: Sequence[str] | None = None) -> DataFrame:
    return revenue.revenue_trend(monthly_revenue_by_category(spark, source_dir), categories)


def category_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.dimension_values(monthly_revenue_by_category(spark, source_dir), "category")


def state_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.dimension_values(_staged(spark, source_dir).customers, "customer_state", drop_null=False)


# Sellers and delivery --------------------------------------------------------------


def seller_order_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return sellers.seller_order_facts(_staged(spark, source_dir))


def seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return sellers.seller_performance(seller_order_facts(spark, source_dir))


def quadrant_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return sellers.quadrant_counts(seller_performance(spark, source_dir))


def quadrant_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return sellers.quadrant_profile(seller_performance(spark, source_dir))


def seller_revenue_tier(spark: SparkSession, source_dir: str, percentile: float = 0) -> DataFrame:
    return sellers.seller_revenue_tier(seller_performance(spark, source_dir), percentile)


def seller_tier_quadrant_counts(spark: SparkSession, source_dir: str, percentile: float = 0) -> DataFrame:
    return sellers.seller_tier_quadrant_counts(seller_performance(spark, source_dir), percentile)


def approx_seller_revenue_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    return sellers.seller_revenue_tier(seller_performance(spark, source_dir), approx=True, with_cutoff=True)


def late_delivery_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller quadrant, how much lateness comes from late hand-over and how much from transit."""
    t = _staged(spark, source_dir)
    return sellers.late_delivery_causes(t, sellers.seller_performance(sellers.seller_order_facts(t)))


def delivery_delay_vs_review(spark: SparkSession, source_dir: str) -> DataFrame:
    return sellers.delivery_delay_vs_review(_staged(spark, source_dir))


def delay_vs_review_by_region(spark: SparkSession, source_dir: str, states: Sequence[str] | None = None) -> DataFrame:
    return sellers.delay_vs_review_by_region(_staged(spark, source_dir), states)


def delivery_promises(spark: SparkSession, source_dir: str, share: str = "0.95") -> DataFrame:
    """Per route between states, the promised delivery time and the one that would have held."""
    return delivery.delivery_promises(_staged(spark, source_dir), share)


def freight_by_distance(spark: SparkSession, source_dir: str, width_km: int = 250) -> DataFrame:
    """Freight, delivery time and lateness by distance from seller to buyer."""
    return delivery.freight_by_distance(_staged(spark, source_dir), width_km)


def late_delivery_risk(spark: SparkSession, source_dir: str, days: int = 90) -> DataFrame:
    """The risk that each recent order comes late, from what was known at purchase."""
    return delivery.late_delivery_risk(_staged(spark, source_dir), days)


def late_delivery_vs_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether people whose first order came late return less often."""
    return delivery.late_delivery_vs_return(_staged(spark, source_dir))


# Funnel ----------------------------------------------------------------------------


def _funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _staged(spark, source_dir)
    return funnel.order_funnel_stages(t, revenue.order_revenue(t))


def order_funnel_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.public(_funnel(spark, source_dir))


def funnel_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.funnel_summary(_funnel(spark, source_dir))


def funnel_summary_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.funnel_summary_by(_funnel(spark, source_dir), "category")


def funnel_summary_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.funnel_summary_by(_funnel(spark, source_dir), "customer_state")


def funnel_summary_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.funnel_summary_by_month(_funnel(spark, source_dir))


def funnel_stage_counts(spark: SparkSession, source_dir: str, category: str | None = None) -> DataFrame:
    return funnel.funnel_stage_counts(_funnel(spark, source_dir), category)


def category_funnel_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.category_funnel_counts(_funnel(spark, source_dir))


def funnel_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.funnel_by_category(_funnel(spark, source_dir))


def funnel_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.funnel_by_state(_funnel(spark, source_dir))


def stage_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.stage_crosstab(_funnel(spark, source_dir))


def funnel_bottleneck(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.funnel_bottleneck(_funnel(spark, source_dir))


def funnel_median_lags(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.funnel_median_lags(_funnel(spark, source_dir))


def approx_funnel_median_lags(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.funnel_median_lags(_funnel(spark, source_dir), approx=True)


# Cohorts ---------------------------------------------------------------------------


def _first_orders(t: Staged) -> DataFrame:
    return cohorts.customer_first_order(t, revenue.order_revenue(t))


def _cohort(t: Staged) -> DataFrame:
    return cohorts.customer_cohort(t, revenue.order_revenue(t))


def customer_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return _first_orders(_staged(spark, source_dir))


def customer_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cohort(_staged(spark, source_dir))


def cohort_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.cohort_repeat_rate(customer_cohort(spark, source_dir))


def overall_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.overall_repeat_rate(customer_cohort(spark, source_dir))


def repeat_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.repeat_rate_by_category(customer_cohort(spark, source_dir))


def first_order_value_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.first_order_value_buckets(customer_cohort(spark, source_dir))


def approx_first_order_value_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.first_order_value_buckets(customer_cohort(spark, source_dir), approx=True)


def repeat_rate_by_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.repeat_rate_by_value(customer_cohort(spark, source_dir))


def cohort_retention_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _staged(spark, source_dir)
    return cohorts.cohort_retention_matrix(t, _first_orders(t))


def approx_monthly_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohorts.monthly_buyers(_staged(spark, source_dir), approx=True)


def customer_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    return geo.customer_geolocation(_staged(spark, source_dir))


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, paid value, instalments and value share per purchase month and payment type."""
    return payments.payment_method_mix(_staged(spark, source_dir))


def seller_repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers per seller and the share who bought from it again."""
    return service.seller_repeat_buyers(_staged(spark, source_dir))


def seller_shipping_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller, lines handed to the carrier after their shipping limit and the mean days late."""
    return service.seller_shipping_lateness(_staged(spark, source_dir))


def review_response_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per review score, answered reviews, mean days to answer and share answered within two days."""
    return service.review_response_days(_staged(spark, source_dir))


def state_pair_freight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller state and buyer state, delivered lines, orders, mean freight and delivery days."""
    return service.state_pair_freight(_staged(spark, source_dir))


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order, what its lines cost against what was paid."""
    raw = Exports(spark, source_dir)
    return payments.payment_reconciliation(raw["order_items"], raw["order_payments"], Staged.from_raw(raw))


def second_order_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of people who have bought again within so many days of their first order."""
    return cohorts.second_order_curve(_staged(spark, source_dir))


def review_comment_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of review comments with the scores and late deliveries that go with them."""
    return reviews.review_comment_words(_staged(spark, source_dir))


def review_score_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """What moves review scores most: delay, delivery time, value, freight or size of the order."""
    return reviews.review_score_drivers(_staged(spark, source_dir))


# Experiments and regression ----------------------------------------------------------


def matched_state_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.matched_state_pairs(regional_analysis(spark, source_dir))


def _pair(spark: SparkSession, t: Staged, control: str | None, treatment: str | None) -> DataFrame:
    """The named pair of states, or the best-matched one."""
    if control is None and treatment is None:
        return stats.best_pair(revenue.regional_analysis(t))
    if control is None or treatment is None:
        raise ValueError("name both control and treatment, or neither")
    return stats.pair_frame(spark, control, treatment)


def experiment_sample(
    spark: SparkSession, source_dir: str, control: str | None = None, treatment: str | None = None
) -> DataFrame:
    """The sample of a pair of states, by default the best-matched one."""
    t = _staged(spark, source_dir)
    return stats.experiment_sample(t, _pair(spark, t, control, treatment))


def welch_t_test(
    spark: SparkSession,
    source_dir: str,
    control: str | None = None,
    treatment: str | None = None,
    metric: str = "delivery_days",
) -> DataFrame:
    """A metric of a pair of states, by default the best-matched one."""
    t = _staged(spark, source_dir)
    return stats.welch_t_test(t, _pair(spark, t, control, treatment), metric)


def mean_difference_ci(
    spark: SparkSession,
    source_dir: str,
    control: str | None = None,
    treatment: str | None = None,
    metric: str = "delivery_days",
) -> DataFrame:
    """A metric of a pair of states, by default the best-matched one."""
    t = _staged(spark, source_dir)
    return stats.mean_difference_ci(t, _pair(spark, t, control, treatment), metric)


def experiment_decision(spark: SparkSession, source_dir: str, min_effect: float = DEFAULT_MIN_EFFECT_DAYS) -> DataFrame:
    """Decision on delivery days for the best-matched pair, lower is better."""
    t = _staged(spark, source_dir)
    result = stats.experiment_stats(t, _pair(spark, t, None, None))
    return stats.experiment_decision(result, min_effect)


def state_delivery_experiment(spark: SparkSession, source_dir: str, min_effect: float = DEFAULT_MIN_EFFECT_DAYS) -> DataFrame:
    t = _staged(spark, source_dir)
    return stats.state_delivery_experiment(t, revenue.regional_analysis(t), min_effect)


def repeat_purchase_logit(spark: SparkSession, source_dir: str) -> DataFrame:
    fit = stats.fit_repeat_logit(customer_cohort(spark, source_dir))
    return stats.logit_terms(spark, fit)


def logit_fit_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    fit = stats.fit_repeat_logit(customer_cohort(spark, source_dir))
    return stats.logit_fit_stats(spark, fit)


def repeat_purchase_logit_with_category(spark: SparkSession, source_dir: str) -> DataFrame:
    fit = stats.fit_repeat_logit(
        customer_cohort(spark, source_dir),
        categorical=("first_order_state", "first_order_category"),
    )
    return stats.logit_terms(spark, fit)


# Data quality ------------------------------------------------------------------------


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = Exports(spark, source_dir)
    return quality.cleaning_audit(raw, Staged.from_raw(raw))


def bad_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = Exports(spark, source_dir)
    return quality.bad_value_counts(raw["order_items"], Staged.from_raw(raw).products)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that point to a missing order, product, seller, customer or zip prefix."""
    return quality.orphan_references(_staged(spark, source_dir))


def unusable_money_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine rows, written next to the staging tables and read back."""
    root = job_root(spark, "stage_all_tables", source_dir)
    lines = quality.unusable_money_lines(Exports(spark, source_dir)["order_items"])
    write_table(lines, root, "quarantine_order_items")
    return read_table(spark, root, "quarantine_order_items")


def view_fanout_check(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = Exports(spark, source_dir)
    t = Staged.from_raw(raw)
    v1 = revenue.order_revenue(t)
    v10 = cohorts.customer_cohort(t, v1)
    return quality.view_fanout_check(raw["order_reviews"], t, funnel.order_funnel_stages(t, v1), v10)


def duplicate_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_key_profile(Exports(spark, source_dir))


# Streaming ---------------------------------------------------------------------------


def _stream_root(spark: SparkSession, job: str, source_dir: str, table: str) -> tuple[str, str]:
    """The export a stream reads and the folder of its table and progress.

    A single-file export that was replaced is another stream, so it gets a
    new folder instead of adding to what the old file gave.
    """
    source = export_path(spark, source_dir, table)
    if source is None:
        raise FileNotFoundError(f"raw export '{table}' not found under {source_dir}")
    return source, job_root(spark, job, source + file_version(spark, source))


def stream_stage_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the orders stream over the export until caught up; the maintained table."""
    source, root = _stream_root(spark, "stream_first_orders", source_dir, "shop_orders")
    query = live_staging.run_stage_orders(spark, source, f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return live_staging.read_staged_orders(spark, f"{root}/table")


def stream_latest_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the reviews stream over the export until caught up; the maintained table."""
    source, root = _stream_root(spark, "stream_latest_reviews", source_dir, "order_reviews")
    query = live_staging.run_latest_reviews(spark, source, f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return live_staging.read_latest_reviews(spark, f"{root}/table")


def live_category_gmv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the order-line stream against the fixed staged tables; the maintained GMV table."""
    source, root = _stream_root(spark, "live_category_gmv", source_dir, "order_items")
    t = _staged(spark, source_dir)
    for name in ("orders", "products", "customers"):
        write_table(getattr(t, name), f"{root}/fixed", STAGED_TABLES[name])
    fixed = Staged.from_warehouse(spark, f"{root}/fixed")
    query = live_revenue.run_live_category_gmv(
        spark, source, fixed, f"{root}/state", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return live_revenue.read_live_category_gmv(spark, f"{root}/state")

