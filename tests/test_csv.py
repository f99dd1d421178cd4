"""CSV files read in many tasks give the rows of a plain reader, in order."""

from __future__ import annotations

import csv
import os
import random

from bazaarflow.sources.csvfiles import read_csv
from bazaarflow.sources.exports import RAW_SCHEMAS
from bazaarflow.streaming.staging import read_latest_reviews, read_staged_orders, run_latest_reviews, run_stage_orders


def write(path, header, rows, end="\n"):
    with open(path, "w", encoding="utf-8", newline="") as f:
        csv.writer(f, lineterminator=end).writerows([header, *rows])


def test_quoted_line_breaks_do_not_keep_a_file_in_one_task(spark, scratch_dir):
    rnd = random.Random(1)
    parts = ["a", " b ", "ü", '"', '""', ",", "\n", "\r\n", "\n\n", "007", "x" * 300, "line\nbreak, \"quoted\"\n"]
    rows = [[str(i), "".join(rnd.choices(parts, k=rnd.randrange(6))), rnd.choice(parts)] for i in range(3000)]
    rows[700][1] = "\n".join(["long"] * 9000)  # runs on over several blocks
    os.mkdir(f"{scratch_dir}/t.csv")
    write(f"{scratch_dir}/t.csv/part-00000.csv", ["z", "y", "x w"], rows[:2500])
    write(f"{scratch_dir}/t.csv/part-00001.csv", ["z", "y", "x w"], rows[2500:], end="\r\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        found = read_csv(spark, f"{scratch_dir}/t.csv")
        assert found.rdd.getNumPartitions() > 20
        got = found.orderBy("_source_file", "_source_row").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found.columns[:3] == ["z", "y", "x w"]
    assert [[v or "" for v in r[:3]] for r in got] == rows


def test_streams_read_csv_exports_by_header(spark, scratch_dir):
    os.mkdir(f"{scratch_dir}/order_reviews.csv")
    names = RAW_SCHEMAS["order_reviews"].fieldNames()
    rows = [["r1", "o1", "4", "", "good\nline", "2020-01-01", "2020-01-02"], ["r2", "o1", "n/a", "", "", "2020-01-01", "2020-01-03"]]
    for i, row in enumerate(rows):
        write(f"{scratch_dir}/order_reviews.csv/{i}.csv", names[::-1], [row[::-1]])
    run_latest_reviews(spark, f"{scratch_dir}/order_reviews.csv", f"{scratch_dir}/table", f"{scratch_dir}/progress").awaitTermination()
    got = read_latest_reviews(spark, f"{scratch_dir}/table").collect()
    assert [(r.review_id, r.review_score, r.review_comment_message) for r in got] == [("r2", None, None)]


def test_the_orders_stream_keeps_the_first_row_of_a_csv_export(spark, scratch_dir):
    names = RAW_SCHEMAS["shop_orders"].fieldNames()
    rows = [[f"o{i % 40}", f"c{i}", "delivered", *[""] * 5] for i in range(400)]
    write(f"{scratch_dir}/shop_orders.csv", names, rows)
    run_stage_orders(spark, f"{scratch_dir}/shop_orders.csv", f"{scratch_dir}/table", f"{scratch_dir}/progress").awaitTermination()
    got = {r.order_id: r.customer_id for r in read_staged_orders(spark, f"{scratch_dir}/table").collect()}
    assert got == {f"o{i}": f"c{i}" for i in range(40)}
