"""Hand-computed cases of the analyses beyond the views: SQL by name, quantiles, retention, reviews, payments, references."""

from __future__ import annotations

import random
import unicodedata
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from bazaarflow import jobs
from bazaarflow.operators import exact_quantiles
from bazaarflow.plans import adhoc, cohorts, payments
from bazaarflow.plans.model import Staged
from fixtures import five_orders, raw_frame
from oracle import data_dir


@pytest.fixture(scope="module")
def raw(spark):
    return five_orders(spark)


def staged(spark, raw, **tables):
    """The five orders' tables with some replaced."""
    return Staged.from_raw(raw | {name: raw_frame(spark, name, rows) for name, rows in tables.items()})


# SQL by name -----------------------------------------------------------------------


def test_sql_reads_tables_and_views_and_takes_arguments_as_values(spark, raw):
    t = Staged.from_raw(raw)
    joined = "SELECT o.order_id FROM stg_orders o JOIN v_order_revenue v USING (order_id) WHERE v.category = :category"
    assert {r[0] for r in adhoc.run_sql(spark, t, joined, {"category": "toys"}).collect()} == {"o1", "o2"}
    text = "toys' OR '1' = '1"
    assert adhoc.run_sql(spark, t, joined, {"category": text}).count() == 0
    assert adhoc.run_sql(spark, t, "SELECT :text AS text", {"text": text}).first().text == text
    with pytest.raises(AnalysisException, match="stg_nothing"):
        adhoc.run_sql(spark, t, "SELECT * FROM stg_nothing")


def test_jobs_take_the_dashboards_choices(spark):
    source = data_dir("sf0.001")
    tier = jobs.seller_revenue_tier(spark, source, percentile=75)
    every = [float(r.revenue) for r in jobs.seller_performance(spark, source).collect()]
    assert sorted(float(r.revenue) for r in tier.collect()) == sorted(v for v in every if v >= np.percentile(every, 75))
    categories = [r[0] for r in jobs.category_values(spark, source).collect()][-2:]
    assert {r.category for r in jobs.revenue_trend(spark, source, categories).collect()} == set(categories)
    one, other = [r.customer_state for r in jobs.regions_by_volume(spark, source).collect()][:2]
    assert {r.customer_state for r in jobs.delay_vs_review_by_region(spark, source, [one]).collect()} == {one}
    test = jobs.welch_t_test(spark, source, other, one, "review_score").first()
    assert (test.control, test.treatment, test.metric) == (other, one, "review_score")
    with pytest.raises(ValueError):
        jobs.experiment_sample(spark, source, control=one)


# Quantiles -------------------------------------------------------------------------


@pytest.mark.parametrize("n", [0, 1, 2, 7, 1000])
def test_quantiles_equal_those_of_one_task(spark, n):
    rnd = random.Random(n)
    rows = [(rnd.choice([None, 1.5, rnd.gauss(0, 9), float(rnd.randrange(4))]), rnd.random(), None) for _ in range(n)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.77, 1.0]
    found = exact_quantiles(df, ["a", "b", "c"], probs).first()
    expected = df.agg(*(F.percentile(c, probs).alias(c) for c in "abc")).first()
    for c in "abc":
        assert found[c] == (expected[c] if expected[c] is None else pytest.approx(expected[c], abs=1e-12)) or (
            expected[c] is None and found[c] == [None] * len(probs)
        )


# Second orders ---------------------------------------------------------------------


def test_second_order_curve_counts_only_people_who_had_the_time(spark, raw):
    days = {"u1": (0, 5), "u2": (0, 5, 9), "u3": (2, 2), "u4": (4,), "u5": (0, 8), "u6": (14,), "u7": (None, 1)}
    orders, customers = [], []
    for person, bought in days.items():
        for i, day in enumerate(bought):
            when = None if day is None else f"2020-01-{day + 1:02d} 12:00:00"
            orders.append((f"{person}-{i}", f"{person}-{i}", "delivered", when, None, None, None, None))
            customers.append((f"{person}-{i}", person, "1", "x", "sp"))
    orders.append(("late", "u1-0", "canceled", "2021-01-01", None, None, None, None))
    got = cohorts.second_order_curve(staged(spark, raw, shop_orders=orders, customers=customers)).collect()
    # times: u1 5, u2 5, u3 0 and u5 8 bought again; u4 had 10 days, u6 none
    shares = [1 / 6, 1 - 5 / 6 * 2 / 4, 1 - 5 / 6 * 2 / 4 * 1 / 2]
    assert [(r.days, r.at_risk, r.bought_again) for r in sorted(got)] == [(0, 6, 1), (5, 4, 2), (8, 2, 1)]
    assert [r.repurchased_share for r in sorted(got)] == pytest.approx(shares)


# Reviews ---------------------------------------------------------------------------


# Payments and references -----------------------------------------------------------


def test_every_payment_status(spark, raw):
    line = lambda order, price, n=1: (order, n, "p1", "s1", None, price, "1")
    items = [line("even", "9"), line("over", "9"), line("under", "9"), line("under", "x", 2), line("unpaid", "9"), line("unpaid", "9")]
    paid = [(o, 1, "boleto", 1, v) for o, v in [("even", "10"), ("over", "12.5"), ("under", "4"), ("paid", "3"), ("void", "R$ 3")]]
    orders = [(o, "c1", "canceled", *[None] * 5) for o in ("even", "over", "under", "unpaid", "empty")]
    tables = {"order_items": items, "order_payments": [*paid, paid[-1]], "shop_orders": orders}
    t = staged(spark, raw, **tables)
    frames = [raw_frame(spark, name, tables[name]) for name in ("order_items", "order_payments")]
    got = {r.order_id: tuple(r)[1:] for r in payments.payment_reconciliation(*frames, t).collect()}
    d = Decimal
    assert got == {
        "even": (True, d("10.00"), d("10.00"), d("0.00"), "settled", 0),
        "over": (True, d("10.00"), d("12.50"), d("2.50"), "overpaid", 0),
        "under": (True, d("10.00"), d("4.00"), d("-6.00"), "underpaid", 1),
        "unpaid": (True, d("10.00"), None, None, "unpaid", 0),
        "paid": (False, None, d("3.00"), None, "no_lines", 0),
        "void": (False, None, None, None, "empty", 1),
        "empty": (True, None, None, None, "empty", 0),
    }
