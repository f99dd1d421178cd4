"""Promises, distances, lateness risk and return on small hand-built exports and on held-out orders."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

import oracle
from fixtures import five_orders, raw_frame
from bazaarflow import jobs
from bazaarflow.plans import categories, delivery, revenue
from bazaarflow.plans.model import Staged
from bazaarflow.sources.exports import Exports


def test_needed_days_keep_exactly_the_share(spark):
    raw = five_orders(spark)
    orders = [
        (f"o{i}", "c1", "delivered", "2018-01-01 12:00:00", None, None, f"2018-01-{1 + i:02d} 12:00:00", "2018-01-10 12:00:00")
        for i in range(1, 21)
    ]
    # a second more than 19 days counts as 20
    orders[18] = (*orders[18][:6], "2018-01-20 12:00:01", orders[18][7])
    raw["shop_orders"] = raw_frame(spark, "shop_orders", orders)
    lines = [(f"o{i}", n, "p1", "s1", None, "1", "1") for i in range(1, 21) for n in (1, 2)]
    raw["order_items"] = raw_frame(spark, "order_items", [*lines, ("o1", 3, "p1", "nobody", None, "1", "1")])
    t = Staged.from_raw(raw)
    assert [tuple(r) for r in delivery.delivery_promises(t).collect()] == [("sp", "sp", 20, 9.0, 0.45, 20)]
    assert delivery.delivery_promises(t, "0.9").first()["needed_days"] == 18


def test_distance_bands(spark):
    raw = five_orders(spark)
    raw["geolocation"] = raw_frame(
        spark,
        "geolocation",
        [("01001", 0.0, 0.0, "x", "SP"), ("20001", 0.0, 3.0, "x", "RJ"), ("01002", 91.0, 0.0, "x", "SP")],
    )
    found = {r["from_km"]: r for r in delivery.freight_by_distance(Staged.from_raw(raw)).collect()}
    # three degrees of the equator are 334 km; the buyer of o3 has no usable coordinates
    assert {k: r["lines"] for k, r in found.items()} == {0: 1, 250: 2, None: 1}
    assert found[250]["avg_freight"] == 10.0 and found[250]["freight_ratio"] == 0.1
    assert found[None]["late_share"] == 1.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_return_after_a_late_delivery_matches_reference_sql(spark, folder):
    source = oracle.data_dir(folder)
    found = jobs.late_delivery_vs_return(spark, source)
    expected = oracle.duck_rows(oracle.duck(source), delivery.LATE_DELIVERY_VS_RETURN_SQL)
    assert oracle.diff(oracle.spark_rows(found.drop("p_value")), expected) == ""
    row = found.first()
    if row["chi_square"] is not None:
        assert row["p_value"] == pytest.approx(math.erfc(math.sqrt(row["chi_square"] / 2)))


def test_return_without_comparable_people(spark):
    row = delivery.late_delivery_vs_return(Staged.from_raw(five_orders(spark))).first()
    # u1 got o1 half a day late and bought again, u2 got o3 late; nobody was on time
    assert tuple(row) == (2, 0, 1, 0, None, None, None)


def test_risk_beats_the_constant_share_and_ignores_what_came_later(spark):
    raw = Exports(spark, oracle.data_dir("sf0.1"))
    t = Staged.from_raw(raw)
    orders = t.orders.select("order_id", "order_status", *(delivery.PURCHASED, delivery.DELIVERED, delivery.ESTIMATE)).toPandas()
    risks = {r["order_id"]: r["late_risk"] for r in delivery.late_delivery_risk(t).collect()}
    timed = orders.dropna(subset=[delivery.PURCHASED, delivery.ESTIMATE])
    begin = timed[delivery.PURCHASED].max() - pd.Timedelta(days=90)
    assert set(risks) == set(timed[timed[delivery.PURCHASED] >= begin]["order_id"])
    late = timed[delivery.DELIVERED] > timed[delivery.ESTIMATE]
    constant = late[(timed[delivery.PURCHASED] < begin) & (timed[delivery.DELIVERED] < begin)].mean()
    judged = timed["order_id"].isin(risks) & (timed["order_status"] == "delivered") & timed[delivery.DELIVERED].notna()
    outcome = late[judged].astype(float)
    error = ((timed[judged]["order_id"].map(risks) - outcome) ** 2).mean()
    assert error < 0.9 * ((constant - outcome) ** 2).mean()

    after = F.col("order_delivered_customer_date") >= F.lit(str(begin))
    changed = raw["shop_orders"].withColumn(
        "order_delivered_customer_date", F.when(after, F.lit("2024-06-01")).otherwise(F.col("order_delivered_customer_date"))
    )
    tables = {name: raw[name] for name in ("order_items", "customers", "sellers")} | {"shop_orders": changed}
    again = {r["order_id"]: r["late_risk"] for r in delivery.late_delivery_risk(Staged.from_raw(tables)).collect()}
    assert again == pytest.approx(risks, abs=1e-9)


def test_risk_is_unknown_without_earlier_deliveries(spark):
    rows = delivery.late_delivery_risk(Staged.from_raw(five_orders(spark))).collect()
    assert {(r["order_id"], r["late_risk"]) for r in rows} == {(f"o{i}", None) for i in range(1, 6)}


def test_categories_of_one_person_pair_across_orders(spark):
    raw = five_orders(spark)
    found = categories.categories_bought_together(revenue.order_revenue(Staged.from_raw(raw)))
    # u1 bought books and toys; the only pair is as common as expected at twice its share
    assert [tuple(r) for r in found.collect()] == [("books", "toys", 1, 2.0)]
    nobody = {**raw, "order_items": raw["order_items"].limit(0)}
    assert categories.categories_bought_together(revenue.order_revenue(Staged.from_raw(nobody))).collect() == []


def test_growth_factors_multiply_to_the_growth(spark):
    for r in jobs.category_growth_causes(spark, oracle.data_dir("sf0.01")).collect():
        assert r["market_factor"] * r["share_factor"] * r["order_value_factor"] == pytest.approx(1 + r["pct_change"] / 100)
