"""The batch build: input checks, idempotent writes, CSV exports and cross-view invariants."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import oracle
from bazaarflow import jobs
from bazaarflow.plans import pipeline
from bazaarflow.sources.exports import RAW_TABLES, MissingColumnsError, read_csv, read_export


def copy_exports(source: str, target: str, skip=()) -> None:
    os.makedirs(target, exist_ok=True)
    for t in RAW_TABLES:
        if t not in skip:
            shutil.copy(os.path.join(source, f"{t}.parquet"), os.path.join(target, f"{t}.parquet"))


def test_missing_exports_are_all_named_and_nothing_is_written(spark, scratch_dir):
    src = os.path.join(scratch_dir, "exports")
    copy_exports(oracle.data_dir("sf0.001"), src, skip=("sellers", "geolocation"))
    root = os.path.join(scratch_dir, "warehouse")
    with pytest.raises(pipeline.MissingExportsError) as err:
        pipeline.rebuild(spark, src, root)
    assert "sellers" in str(err.value) and "geolocation" in str(err.value)
    assert not os.path.exists(root)


def test_rebuild_twice_gives_the_same_tables(spark, scratch_dir):
    src = oracle.data_dir("sf0.001")
    root = os.path.join(scratch_dir, "warehouse")
    first = sorted(tuple(r) for r in pipeline.rebuild(spark, src, root).collect())
    raw_before = spark.read.parquet(os.path.join(root, "raw", "shop_orders")).count()
    second = sorted(tuple(r) for r in pipeline.rebuild(spark, src, root).collect())
    assert first == second and len(first) == 28
    assert raw_before == pq.ParquetFile(os.path.join(src, "shop_orders.parquet")).metadata.num_rows
    assert spark.sql("SELECT count(*) AS n FROM v_funnel_summary").collect()[0].n == 1


def test_csv_export_keeps_quoted_newlines_and_leading_zeros(spark, scratch_dir):
    path = os.path.join(scratch_dir, "customers.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n")
        f.write('c1,u1,01037,"sao\npaulo ""centro""",SP\n')
        f.write("c2,u2,20001,rio,RJ\n")
    rows = read_csv(spark, path).orderBy("customer_id").collect()
    assert len(rows) == 2
    assert rows[0].customer_zip_code_prefix == "01037"
    assert rows[0].customer_city == 'sao\npaulo "centro"'


def test_quarantine_and_staged_lines_account_for_every_line(spark):
    src = oracle.data_dir("odd")
    staged = jobs.stage_order_items(spark, src).count()
    quarantined = jobs.unusable_money_lines(spark, src).count()
    distinct = spark.read.parquet(os.path.join(src, "order_items.parquet")).distinct().count()
    assert staged + quarantined == distinct


def test_view_invariants(spark):
    src = oracle.data_dir("odd")
    v1 = jobs.order_revenue(spark, src)
    v2 = jobs.monthly_revenue_by_category(spark, src)
    assert v1.agg(F.sum("price")).first()[0] == v2.agg(F.sum("gmv")).first()[0]
    v10 = jobs.customer_cohort(spark, src)
    assert jobs.cohort_repeat_rate(spark, src).agg(F.sum("cohort_size")).first()[0] == v10.count()
    v5 = jobs.seller_performance(spark, src)
    assert jobs.quadrant_counts(spark, src).agg(F.sum("seller_count")).first()[0] == v5.count()
    v7 = jobs.order_funnel_stages(spark, src)
    assert v7.count() == v7.select("order_id").distinct().count()
    assert jobs.stage_crosstab(spark, src).agg(F.sum("orders")).first()[0] == v7.count()


def test_results_do_not_depend_on_partitioning(spark):
    src = oracle.data_dir("odd")
    names = ["seller_performance", "customer_first_order", "stage_geolocation", "stage_orders"]
    before = {n: oracle.normalise(getattr(jobs, n)(spark, src).collect()) for n in names}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        after = {n: oracle.normalise(getattr(jobs, n)(spark, src).collect()) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert before == after


def _copy_exports(src, target, leave_out=()):
    for table in RAW_TABLES:
        if table not in leave_out:
            os.symlink(os.path.join(src, f"{table}.parquet"), os.path.join(target, f"{table}.parquet"))


def test_csv_columns_are_found_by_name(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "sellers.csv"), "w", encoding="utf-8") as f:
        f.write("seller_state,note,seller_id,seller_city,seller_zip_code_prefix\nSP,kept,s1,NaN,01037\n")
    row = read_export(spark, scratch_dir, "sellers").first()
    assert (row.seller_id, row.seller_zip_code_prefix, row.seller_city, row.seller_state, row.note) == (
        "s1", "01037", None, "SP", "kept"
    )


def test_a_missing_column_stops_the_build_before_anything_is_written(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.mkdir(src)
    _copy_exports(oracle.data_dir("sf0.001"), src, leave_out=["order_items"])
    lines = pq.read_table(os.path.join(oracle.data_dir("sf0.001"), "order_items.parquet"))
    pq.write_table(lines.drop(["price"]), os.path.join(src, "order_items.parquet"))
    with pytest.raises(MissingColumnsError, match="price"):
        pipeline.rebuild(spark, src, os.path.join(scratch_dir, "out"))
    assert not os.path.exists(os.path.join(scratch_dir, "out"))


def test_the_first_row_counts_in_exports_of_several_files(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.mkdir(src)
    _copy_exports(oracle.data_dir("sf0.001"), src, leave_out=["shop_orders"])
    orders = pq.read_table(os.path.join(oracle.data_dir("sf0.001"), "shop_orders.parquet"))
    changed = orders.set_column(2, "order_status", [["canceled"] * len(orders)])
    os.mkdir(os.path.join(src, "shop_orders.parquet"))
    pq.write_table(orders, os.path.join(src, "shop_orders.parquet", "part-99999-x.parquet"))
    for n in range(100000, 100003):
        pq.write_table(changed, os.path.join(src, "shop_orders.parquet", f"part-{n}-x.parquet"))
    want = oracle.normalise(jobs.stage_orders(spark, oracle.data_dir("sf0.001")).collect())
    assert oracle.normalise(jobs.stage_orders(spark, src).collect()) == want
    pipeline.stage_all(spark, src, os.path.join(scratch_dir, "out"))
    stored = spark.read.parquet(os.path.join(scratch_dir, "out", "stg_orders"))
    assert oracle.normalise(stored.collect()) == want


def test_registering_views_stores_nothing(spark):
    jobs.register_analytic_views(spark, oracle.data_dir("sf0.001"))
    root = spark.conf.get("spark.checkpoint.dir")
    files = [f for d, _, names in os.walk(root) for f in names]
    jobs.register_analytic_views(spark, oracle.data_dir("sf0.001"))
    assert files == [f for d, _, names in os.walk(root) for f in names]
