"""Streaming jobs equal batch staging whatever the batch boundaries, arrival order or restarts."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq

import oracle
from bazaarflow import jobs
from bazaarflow.plans.model import STAGED_TABLES, Staged
from bazaarflow.sources.warehouse import write_table
from bazaarflow.streaming import revenue as live_revenue
from bazaarflow.streaming import staging as live_staging


def split_export(source_dir: str, table: str, parts: int) -> list:
    """The export cut into ``parts`` consecutive row ranges, in file order."""
    t = pq.read_table(os.path.join(source_dir, f"{table}.parquet"))
    step = -(-t.num_rows // parts)
    return [t.slice(i * step, step) for i in range(parts)]


def land(chunks, folder: str, start: int, order=None) -> None:
    """Write chunks as files arriving one second apart, in ``order`` (default: as given)."""
    os.makedirs(folder, exist_ok=True)
    stamp = time.time() - 10_000
    for rank, i in enumerate(order if order is not None else range(len(chunks))):
        path = os.path.join(folder, f"part-{start + i:05d}.parquet")
        pq.write_table(chunks[i], path)
        os.utime(path, (stamp + start + rank, stamp + start + rank))


def test_orders_stream_equals_batch_staging_across_restarts(spark, scratch_dir):
    source = oracle.data_dir("odd")
    chunks = split_export(source, "shop_orders", 6)
    incoming = os.path.join(scratch_dir, "incoming")
    table, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "checkpoint")
    land(chunks[:3], incoming, 0)
    live_staging.run_stage_orders(spark, incoming, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    first = live_staging.read_staged_orders(spark, table).count()
    land(chunks[3:], incoming, 3)
    live_staging.run_stage_orders(spark, incoming, table, checkpoint, max_files_per_trigger=2).awaitTermination()
    got = live_staging.read_staged_orders(spark, table)
    want = jobs.stage_orders(spark, source)
    assert 0 < first <= got.count()
    assert oracle.normalise(got.collect()) == oracle.normalise(want.collect())


def test_orders_stream_keeps_first_row_in_arrival_order(spark, scratch_dir):
    import pyarrow as pa

    from bazaarflow.sources.exports import RAW_SCHEMAS

    names = RAW_SCHEMAS["shop_orders"].fieldNames()

    def rows(*records):
        schema = pa.schema([(c, pa.string()) for c in names])
        return pa.table({c: [r.get(c) for r in records] for c in names}, schema=schema)

    first = rows(
        {"order_id": "o1", "customer_id": "c1", "order_status": "created"},
        {"order_id": "o1", "customer_id": "c1", "order_status": "shipped"},
        {"order_id": "o2", "customer_id": "c2", "order_status": "delivered",
         "order_purchase_timestamp": "not a time"},
    )
    later = rows(
        {"order_id": "o1", "customer_id": "c9", "order_status": "canceled"},
        {"order_id": "o3", "customer_id": "c3", "order_status": "invoiced",
         "order_purchase_timestamp": "2018-01-02 03:04:05"},
    )
    incoming = os.path.join(scratch_dir, "incoming")
    table, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "checkpoint")
    # the later file's name sorts first, but it arrives second
    land([later, first], incoming, 0, order=[1, 0])
    live_staging.run_stage_orders(spark, incoming, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    got = {r["order_id"]: r for r in live_staging.read_staged_orders(spark, table).collect()}
    assert sorted(got) == ["o1", "o2", "o3"]
    assert (got["o1"]["customer_id"], got["o1"]["order_status"]) == ("c1", "created")
    assert got["o2"]["order_purchase_timestamp"] is None
    assert str(got["o3"]["order_purchase_timestamp"]) == "2018-01-02 03:04:05"


def test_orders_stream_equals_batch_staging_on_files_of_any_age(spark, scratch_dir):
    source = oracle.data_dir("odd")
    chunks = split_export(source, "shop_orders", 5)
    incoming = os.path.join(scratch_dir, "incoming")
    table, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "checkpoint")
    land(chunks, incoming, 0, order=[3, 0, 4, 2, 1])
    live_staging.run_stage_orders(spark, incoming, table, checkpoint).awaitTermination()
    want = oracle.normalise(jobs.stage_orders(spark, source).collect())
    assert oracle.normalise(live_staging.read_staged_orders(spark, table).collect()) == want
    # a file that arrives later changes no known order, though it is older and sorts first
    changed = chunks[0].set_column(2, "order_status", [["canceled"] * len(chunks[0])])
    late = os.path.join(incoming, "a.parquet")
    pq.write_table(changed, late)
    os.utime(late, (time.time() - 20_000,) * 2)
    live_staging.run_stage_orders(spark, incoming, table, checkpoint).awaitTermination()
    assert oracle.normalise(live_staging.read_staged_orders(spark, table).collect()) == want


def test_a_replaced_export_is_streamed_anew(spark, scratch_dir):
    chunks = split_export(oracle.data_dir("sf0.001"), "shop_orders", 3)
    for rows in chunks[:2]:
        pq.write_table(rows, os.path.join(scratch_dir, "shop_orders.parquet"))
        got = jobs.stream_stage_orders(spark, scratch_dir).collect()
        assert oracle.normalise(got) == oracle.normalise(jobs.stage_orders(spark, scratch_dir).collect())


def test_reviews_stream_ignores_arrival_order(spark, scratch_dir):
    source = oracle.data_dir("odd")
    chunks = split_export(source, "order_reviews", 5)
    incoming = os.path.join(scratch_dir, "incoming")
    table, checkpoint = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "checkpoint")
    land(chunks, incoming, 0, order=[4, 2, 0])
    live_staging.run_latest_reviews(spark, incoming, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    land(chunks, incoming, 0, order=[3, 1])
    live_staging.run_latest_reviews(spark, incoming, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    got = live_staging.read_latest_reviews(spark, table)
    want = jobs.stage_order_reviews(spark, source)
    assert oracle.normalise(got.collect()) == oracle.normalise(want.collect())


def test_live_gmv_ignores_repeated_lines_across_batches(spark, scratch_dir):
    source = oracle.data_dir("odd")
    chunks = split_export(source, "order_items", 4)
    chunks.append(chunks[1])  # a whole batch of lines seen before
    incoming = os.path.join(scratch_dir, "incoming")
    root, checkpoint = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "checkpoint")
    staged = Staged.from_exports(spark, source)
    fixed = os.path.join(scratch_dir, "fixed")
    for name in ("orders", "products", "customers"):
        write_table(getattr(staged, name), fixed, STAGED_TABLES[name])
    t = Staged.from_warehouse(spark, fixed)
    land(chunks[:2], incoming, 0)
    live_revenue.run_live_category_gmv(spark, incoming, t, root, checkpoint, max_files_per_trigger=1).awaitTermination()
    land(chunks[2:], incoming, 2)
    live_revenue.run_live_category_gmv(spark, incoming, t, root, checkpoint, max_files_per_trigger=1).awaitTermination()
    got = live_revenue.read_live_category_gmv(spark, root)
    want = jobs.monthly_revenue_by_category(spark, source).select("order_month", "category", "gmv", "orders")
    assert oracle.normalise(got.collect()) == oracle.normalise(want.collect())
