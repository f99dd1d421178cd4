"""Service-level queries on small hand-built exports with hand-computed answers."""

from __future__ import annotations

from decimal import Decimal

from fixtures import five_orders, raw_frame
from bazaarflow.plans import payments, service
from bazaarflow.plans.model import Staged


def _rows(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_seller_shipping_lateness(spark):
    raw = five_orders(spark)
    # an extra line of o2 whose limit is after the carrier hand-over: on time
    raw["order_items"] = raw_frame(
        spark,
        "order_items",
        [tuple(r) for r in raw["order_items"].collect()] + [("o2", 2, "p3", "s3", "2018-03-05", "10", "1")],
    )
    got = _rows(service.seller_shipping_lateness(Staged.from_raw(raw)), "seller_id")
    # o4 has no hand-over time, so its line is left out
    assert {k: (v["shipped_lines"], v["late_lines"], v["late_share"], v["avg_days_late"]) for k, v in got.items()} == {
        ("s1",): (2, 2, 1.0, 1.0),
        ("s2",): (2, 2, 1.0, 2.25),
        ("s3",): (2, 1, 0.5, 1.0),
    }


def test_review_response_days_keeps_negative_and_unanswered(spark):
    raw = five_orders(spark)
    raw["order_reviews"] = raw_frame(
        spark,
        "order_reviews",
        [tuple(r) for r in raw["order_reviews"].collect()]
        + [
            ("r5", "o3", 5, None, None, "2018-02-05", "2018-02-01 00:00:00"),
            ("r6", "o4", 5, None, None, "2018-02-21", None),
        ],
    )
    got = _rows(service.review_response_days(Staged.from_raw(raw)), "review_score")
    assert {k: tuple(v.values())[1:] for k, v in got.items()} == {
        (4,): (1, 1, 2.0, 1.0),
        (5,): (3, 2, -1.5, 1.0),
        (1,): (1, 1, 1.0, 1.0),
    }


def test_payment_method_mix(spark):
    raw = five_orders(spark)
    raw["order_payments"] = raw_frame(
        spark,
        "order_payments",
        [
            ("o1", 1, "boleto", 1, "165"),
            ("o1", 1, "boleto", 1, "165"),
            ("o2", 1, "credit_card", 3, "165"),
            ("o2", 2, "voucher", 1, "35"),
            ("o4", 1, "boleto", 1, "77"),
        ],
    )
    got = _rows(payments.payment_method_mix(Staged.from_raw(raw)), "order_month", "payment_type")
    assert {k: tuple(v.values())[2:] for k, v in got.items()} == {
        ("2018-01", "boleto"): (1, 1, Decimal("165.00"), 1.0, 1.0),
        ("2018-03", "credit_card"): (1, 1, Decimal("165.00"), 3.0, 0.825),
        ("2018-03", "voucher"): (1, 1, Decimal("35.00"), 1.0, 0.175),
    }


def test_state_pair_freight(spark):
    got = _rows(service.state_pair_freight(Staged.from_raw(five_orders(spark))), "seller_state", "customer_state")
    assert {k: tuple(v.values())[2:] for k, v in got.items()} == {
        ("sp", "sp"): (2, 2, 20.0, 14.8),
        ("rj", "sp"): (1, 1, 5.0, 9.5),
        ("sp", "rj"): (1, 1, 15.0, 4.0),
    }
