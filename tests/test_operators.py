"""Parsing, rounding, deduplication, collapsing, quantile and ranking operators."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from decimal import Decimal
from pyspark.sql import functions as F

from bazaarflow.functions import (
    normalize_text,
    parse_money,
    parse_timestamp,
    round_ratio,
)
from bazaarflow.operators import (
    collapse_by_key,
    data_columns,
    dedup_by_key,
    dedup_rows,
    latest_per_key,
    quantile_buckets,
)
from bazaarflow.plans import revenue, stats


def values(df, col):
    return [r[col] for r in df.collect()]


def test_money_rule(spark):
    texts = ["10.125", " 12.5 ", "1e2", "12,50", "NaN", "-3", "R$ 45,00", "", None, "\t7\n", "0", "1E-1", "Infinity"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.v for r in df.select("i", parse_money("t").alias("v")).orderBy("i").collect()]
    d = Decimal
    assert got == [d("10.12"), d("12.50"), d("100.00"), None, None, d("-3.00"), None, None, None, d("7.00"),
                   d("0.00"), d("0.10"), None]


def test_timestamp_rule(spark):
    texts = ["2018-02-30 00:00:00", "2018-02-03", "2018-02-03T10:11:12", "n/a", "2018-02-03 10:11",
             "03/02/2018", "", None, "2018-02-03 10:11:12.5"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.v for r in df.select("i", parse_timestamp("t").alias("v")).orderBy("i").collect()]
    assert got == [None, dt.datetime(2018, 2, 3), dt.datetime(2018, 2, 3, 10, 11, 12), None,
                   dt.datetime(2018, 2, 3, 10, 11), None, None, None, dt.datetime(2018, 2, 3, 10, 11, 12, 500000)]


def test_text_normalisation_strips_any_whitespace_and_keeps_accents(spark):
    df = spark.createDataFrame([("\tSÃO Paulo ",), (None,), (" Rio de Janeiro\r\n",)], "t string")
    assert values(df.select(normalize_text("t").alias("v")), "v") == ["são paulo", None, "rio de janeiro"]


def test_exact_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(1005, 1000, 2), (-1005, 1000, 2), (5, 2, 0), (-5, 2, 0), (1, 3, 3), (7, 0, 2), (0, 5, 1)],
        "n long, d long, p int",
    )
    got = [
        r.v
        for r in df.select(
            F.when(F.col("p") == 2, round_ratio(F.col("n"), F.col("d"), 2))
            .when(F.col("p") == 0, round_ratio(F.col("n"), F.col("d"), 0))
            .otherwise(
                F.when(F.col("p") == 3, round_ratio(F.col("n"), F.col("d"), 3)).otherwise(
                    round_ratio(F.col("n"), F.col("d"), 1)
                )
            )
            .alias("v")
        ).collect()
    ]
    assert got == [1.01, -1.01, 3.0, -3.0, 0.333, None, 0.0]


def _parquet(spark, rows, schema, folder):
    """Rows written as one Parquet file, so file order is list order."""
    path = os.path.join(folder, "t.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def test_first_row_per_key_in_file_order_under_any_partitioning(spark, scratch_dir):
    rows = [(f"k{i % 5}", i) for i in range(200)]
    df = _parquet(spark, rows, "k string, v int", scratch_dir)
    from bazaarflow.operators import with_row_order

    ordered = with_row_order(df).repartition(7, "v")
    got = sorted((r.k, r.v) for r in dedup_by_key(ordered, ["k"]).collect())
    assert got == [(f"k{i}", i) for i in range(5)]


def test_exact_duplicate_rows_collapse_but_pass_through_columns_count(spark):
    df = spark.createDataFrame(
        [("o1", 1, "p1", "10"), ("o1", 1, "p1", "10"), ("o1", 2, "p1", "10")], "o string, n int, p string, price string"
    )
    assert dedup_rows(df).count() == 2


def test_unanswered_review_wins(spark):
    df = spark.createDataFrame(
        [("r1", "o1", dt.datetime(2018, 1, 5)), ("r2", "o1", None), ("r3", "o2", dt.datetime(2018, 1, 5)),
         ("r4", "o2", dt.datetime(2018, 1, 5))],
        "review_id string, order_id string, ts timestamp_ntz",
    )
    got = sorted((r.order_id, r.review_id) for r in latest_per_key(df, ["order_id"], "ts", "review_id").collect())
    assert got == [("o1", "r2"), ("o2", "r4")]


def test_collapse_means_all_rows_and_takes_first_non_null(spark, scratch_dir):
    rows = [("9", 1.0, None), ("9", 2.0, "a"), ("9", 6.0, "b"), (None, 5.0, "z"), ("09", 4.0, None)]
    df = _parquet(spark, rows, "p string, lat double, city string", scratch_dir)
    got = sorted(tuple(r) for r in collapse_by_key(df, "p", ["lat"], ["city"]).collect())
    assert got == [("09", 4.0, None), ("9", 3.0, "a")]


def test_quantile_buckets_merge_repeated_edges(spark):
    vals = [1, 1, 1, 1, 1, 2, 3, 4, 5, 6, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v int")
    out = quantile_buckets(df, "v", 5).collect()
    sizes = {}
    for r in out:
        key = (r.value_bucket, round(r.bucket_low, 9), round(r.bucket_high, 9))
        sizes[key] = sizes.get(key, 0) + 1
    assert sizes == {(1, 1.0, 2.4): 6, (2, 2.4, 4.2): 2, (3, 4.2, 6.0): 2}
    constant = spark.createDataFrame([(i, 7) for i in range(4)], "id int, v int")
    assert {(r.value_bucket, r.bucket_low, r.bucket_high) for r in quantile_buckets(constant, "v", 5).collect()} == {
        (1, 7.0, 7.0)
    }


def _brute_pairs(states, min_orders, k):
    eligible = [s for s in states if s[0] is not None and s[1] >= min_orders]
    out = []
    for a, b in itertools.combinations(eligible, 2):
        if a[1] < b[1] or (a[1] == b[1] and a[0] > b[0]):
            a, b = b, a
        vol = abs(a[1] - b[1]) / max(a[1], b[1])
        mix = None if a[2] is None or b[2] is None else abs(a[2] - b[2])
        out.append((a[0], b[0], vol, mix))
    out.sort(key=lambda p: (p[2], p[3] is None, p[3] if p[3] is not None else 0, p[0], p[1]))
    return out[:k]


def test_matched_pairs_fixture(spark):
    v3 = spark.createDataFrame(
        [("a", 400, 0.10), ("b", 380, 0.30), ("c", 200, 0.10), ("d", 199, 0.10)],
        "customer_state string, orders long, freight_ratio double",
    )
    got = [(r.state_a, r.state_b, round(r.vol_diff_pct, 6), round(r.mix_diff, 6))
           for r in stats.matched_state_pairs(v3).collect()]
    assert got == [("a", "b", 0.05, 0.2), ("b", "c", 0.473684, 0.2), ("a", "c", 0.5, 0.0)]


def test_matched_pairs_equal_brute_force_with_ties(spark):
    random.seed(11)
    for trial in range(4):
        states = [
            (f"s{i:02d}", random.choice([200, 200, 210, 250, 300, 300, 400]), random.choice([None, 0.1, 0.2, 0.3]))
            for i in range(random.randint(2, 30))
        ]
        v3 = spark.createDataFrame(states, "customer_state string, orders long, freight_ratio double")
        k = random.choice([1, 3, 10])
        got = [(r.state_a, r.state_b, r.vol_diff_pct, r.mix_diff) for r in stats.matched_state_pairs(v3, 200, k).collect()]
        want = _brute_pairs(states, 200, k)
        assert [(a, b, round(v, 9), None if m is None else round(m, 9)) for a, b, v, m in got] == [
            (a, b, round(v, 9), None if m is None else round(m, 9)) for a, b, v, m in want
        ], f"trial {trial}"


def test_category_growth_uses_months_with_sales(spark):
    months = ["2018-01", "2018-03", "2018-05", "2018-07", "2018-09", "2018-11"]
    gmv = [300, 300, 300, 600, 600, 600]
    v2 = spark.createDataFrame(
        [(m, "toys", Decimal(g)) for m, g in zip(months, gmv)] + [(m, "books", Decimal(g)) for m, g in zip(months[:5], gmv)],
        "order_month string, category string, gmv decimal(28,2)",
    )
    got = [(r.category, r.pct_change) for r in revenue.category_growth(v2).collect()]
    assert got == [("toys", 100.0)]


def test_data_columns_hide_row_positions(spark):
    from bazaarflow.operators import with_row_order

    df = with_row_order(spark.createDataFrame([(1,)], "a int"))
    assert data_columns(df) == ["a"]
