"""The eleven views on five hand-checked orders."""

from __future__ import annotations

from decimal import Decimal

import pytest

from bazaarflow.plans import cohorts, funnel, revenue
from bazaarflow.plans.model import Staged
from fixtures import five_orders


@pytest.fixture(scope="module")
def t(spark):
    return Staged.from_raw(five_orders(spark))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_one_review_per_order_most_recently_answered(t):
    assert rows(t.order_reviews, "review_id") == [("r2",), ("r3",), ("r4",)]


def test_order_revenue_excludes_canceled_orders(t):
    v1 = revenue.order_revenue(t)
    assert v1.count() == 5
    assert {r.order_id for r in v1.collect()} == {"o1", "o2", "o3", "o5"}


def test_monthly_revenue_compares_with_previous_month_with_sales(t):
    v2 = revenue.monthly_revenue_by_category(revenue.order_revenue(t))
    got = rows(v2, "order_month", "category", "gmv", "orders", "aov", "prev_month_gmv", "mom_pct_change")
    d = Decimal
    assert got == sorted(
        [
            ("2018-01", "toys", d("100.00"), 1, 100.0, None, None),
            ("2018-03", "toys", d("150.00"), 1, 150.0, d("100.00"), 50.0),
            ("2018-01", "books", d("50.00"), 1, 50.0, None, None),
            ("2018-03", "books", d("20.00"), 1, 20.0, d("50.00"), -60.0),
            ("2018-01", "unknown", d("400.00"), 1, 400.0, None, None),
        ]
    )


def test_regional_analysis_is_line_weighted(t):
    got = rows(revenue.regional_analysis(t), "customer_state", "orders", "aov", "avg_freight", "freight_ratio",
               "avg_delivery_days")
    assert got == [("rj", 1, 150.0, 15.0, 0.1, 4.0), ("sp", 2, 275.0, 15.0, 0.082, 13.0)]


def test_funnel_rows_and_summary(t):
    v7 = funnel.order_funnel_stages(t, revenue.order_revenue(t))
    assert rows(v7, "order_id", "category") == [
        ("o1", "toys"), ("o2", "toys"), ("o3", "unknown"), ("o4", None), ("o5", "books")
    ]
    s = funnel.funnel_summary(v7).collect()[0]
    assert (s.n_placed, s.n_approved, s.n_shipped, s.n_delivered, s.n_reviewed) == (5, 4, 4, 3, 3)
    assert (s.pct_approved, s.pct_shipped_of_approved, s.pct_delivered_of_shipped,
            s.pct_reviewed_of_delivered, s.pct_reviewed_of_placed) == (80.0, 100.0, 75.0, 66.67, 60.0)
    assert (s.avg_days_to_approved, s.avg_days_to_shipped, s.avg_days_to_delivered,
            s.avg_days_to_reviewed) == (0.75, 2.0, 8.83, 1.25)


def test_cohorts(t):
    v1 = revenue.order_revenue(t)
    v9 = cohorts.customer_first_order(t, v1)
    assert rows(v9, "customer_unique_id", "first_order_id", "cohort_month", "first_order_state",
                "first_order_value", "first_order_category") == [
        ("u1", "o1", "2018-01", "sp", Decimal("150.00"), "toys"),
        ("u2", "o3", "2018-01", "sp", Decimal("400.00"), "unknown"),
        ("u4", "o5", "2018-03", "sp", Decimal("20.00"), "books"),
    ]
    v10 = cohorts.customer_cohort(t, v1)
    assert rows(v10, "customer_unique_id", "n_orders", "is_repeat_purchaser") == [
        ("u1", 2, 1), ("u2", 1, 0), ("u4", 1, 0)
    ]
    v11 = cohorts.cohort_repeat_rate(v10)
    assert [tuple(r) for r in v11.collect()] == [("2018-01", 2, 1, 50.0), ("2018-03", 1, 0, 0.0)]
