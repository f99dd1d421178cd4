"""Panel tables add up to the dashboard's figures, and the summary repeats those of the single jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bazaarflow import jobs
from bazaarflow.sources.warehouse import job_root, read_table
from oracle import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    return data_dir(request.param)


def test_panels_add_up(spark, source):
    for _ in range(2):
        report = {r.panel: (r.row_count, r.total) for r in jobs.publish_dashboard_tables(spark, source).collect()}
    panels = lambda name: read_table(spark, job_root(spark, "publish_dashboard_tables", source), f"panels/{name}")
    people = jobs.customer_cohort(spark, source)
    assert report["cohort_retention"] == (people.select("cohort_month").distinct().count(), people.count())
    assert report["revenue_trend"][1] == jobs.order_revenue(spark, source).agg(F.sum("price")).first()[0]
    funnel = panels("purchase_funnel").agg(*(F.sum(s) for s in ("placed", "approved", "shipped", "delivered", "reviewed"))).first()
    assert tuple(funnel) == tuple(jobs.funnel_summary(spark, source).first())[:5] and report["purchase_funnel"][1] == funnel[0]
    scores = panels("delivery_review").groupBy("delay_bucket").agg(F.sum("score_sum") / F.sum("scored_orders")).collect()
    regions = jobs.delay_vs_review_by_region(spark, source).agg(F.sum("orders")).first()[0]
    assert report["delivery_review"][1] == regions and len(scores) == 5
    assert report["seller_segmentation"][0] == jobs.seller_performance(spark, source).count()


def test_the_summary_repeats_the_jobs(spark, source):
    found = {(r.figure, r.segment): r.value for r in jobs.insight_summary(spark, source).collect()}
    assert found["orders", ""] == jobs.stage_orders(spark, source).count()
    assert found["order_lines", ""] == jobs.stage_order_items(spark, source).count()
    for r in jobs.quadrant_profile(spark, source).collect():
        assert found["sellers", r.quadrant] == r.sellers and found["mean_revenue", r.quadrant] == pytest.approx(r.mean_revenue)
    for r in jobs.costliest_regions(spark, source).collect():
        assert found["freight_ratio", r.customer_state] == r.freight_ratio
        assert found["avg_delivery_days", r.customer_state] == r.avg_delivery_days
    busiest = jobs.regions_by_volume(spark, source).first()
    assert found["avg_delivery_days", busiest.customer_state] == busiest.avg_delivery_days
    assert found["pseudo_r2", ""] == pytest.approx(jobs.logit_fit_stats(spark, source).first().pseudo_r2)
    test = jobs.state_delivery_experiment(spark, source).first()
    assert test is None or found["p_value", f"{test.control}/{test.treatment}"] == pytest.approx(test.p_value)


def test_the_summary_cleans_each_export_once(spark, source):
    """What is left to compute reads stored tables only, not the exports again."""
    files = jobs.insight_summary(spark, source).inputFiles()
    assert files and not [f for f in files if source in f]
