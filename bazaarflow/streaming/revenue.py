"""Live monthly GMV per category from a stream of raw order lines.

Lines are deduplicated on every raw column by the stream's state store, so a
line repeated in any later batch is ignored.  Each surviving line is cleaned
as in batch staging and joined with the fixed staged orders, products and
customers (stream-static joins).  Per micro-batch, lines are reduced to one
partial per (month, category, order); the touched (month, category) rows are
then recomputed from all partials of their keys and upserted into the
maintained table.  Distinct orders stay exact because partials keep the
order id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bazaarflow.functions import month_label, parse_money, parse_timestamp
from bazaarflow.plans.model import Staged
from bazaarflow.plans.revenue import is_valid_status, with_revenue_sql
from bazaarflow.sources.exports import RAW_SCHEMAS
from bazaarflow.streaming.changelog import read_changes, read_latest, write_batch
from bazaarflow.streaming.staging import read_stream

GMV_KEYS = ("order_month", "category")

PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("order_month", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("gmv", T.DecimalType(28, 2)),
    ]
)

GMV_SCHEMA = T.StructType(
    [
        T.StructField("order_month", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("gmv", T.DecimalType(28, 2)),
        T.StructField("orders", T.LongType()),
    ]
)


def revenue_lines_stream(raw_lines: DataFrame, t: Staged) -> DataFrame:
    """Cleaned, new order lines of valid orders with month and English category."""
    raw_columns = RAW_SCHEMAS["order_items"].fieldNames()
    lines = (
        raw_lines.select(*raw_columns)
        .dropDuplicates(raw_columns)
        .select(
            "order_id",
            "product_id",
            parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
            parse_money("price").alias("price"),
            parse_money("freight_value").alias("freight_value"),
        )
        .filter(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    )
    orders = t.orders.filter(is_valid_status()).select("order_id", "customer_id", "order_purchase_timestamp")
    products = t.products.select("product_id", F.col("product_category_name_english").alias("category"))
    customers = t.customers.select("customer_id")
    return (
        lines.join(orders, "order_id")
        .join(products, "product_id")
        .join(customers, "customer_id")
        .select(
            month_label("order_purchase_timestamp").alias("order_month"),
            "category",
            "order_id",
            "price",
        )
    )


def _keys_match(left: DataFrame, right: DataFrame):
    return [left[k].eqNullSafe(right[k]) for k in GMV_KEYS]


def upsert_gmv_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Add one micro-batch's partials and rewrite the (month, category) rows it touched."""
    partials_path = f"{root}/partials"
    table_path = f"{root}/gmv"
    partial = batch.groupBy("order_month", "category", "order_id").agg(
        F.sum("price").cast("decimal(28,2)").alias("gmv")
    )
    write_batch(partial, partials_path, batch_id)
    touched = spark.read.parquet(f"{partials_path}/batch_id={batch_id}").select(*GMV_KEYS).distinct()
    everything = read_changes(spark, partials_path, PARTIAL_SCHEMA)
    relevant = everything.join(touched, _keys_match(everything, touched), "left_semi")
    rows = relevant.groupBy(*GMV_KEYS).agg(
        F.sum("gmv").cast("decimal(28,2)").alias("gmv"), F.count_distinct("order_id").alias("orders")
    )
    write_batch(rows, table_path, batch_id)


def run_live_category_gmv(
    spark: SparkSession,
    source: str,
    t: Staged,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the live GMV stream; the maintained table lives under ``root``/gmv."""
    stream = revenue_lines_stream(read_stream(spark, source, "order_items", max_files_per_trigger), t)
    return (
        stream.writeStream.outputMode("append")
        .foreachBatch(lambda df, batch_id: upsert_gmv_batch(spark, df, batch_id, root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_live_category_gmv(spark: SparkSession, root: str) -> DataFrame:
    """The maintained GMV table: one row per (month, category), its latest upsert."""
    return read_latest(spark, f"{root}/gmv", list(GMV_KEYS), GMV_SCHEMA)


# Reference SQL (DuckDB): once caught up, the maintained table equals the batch monthly GMV.
LIVE_CATEGORY_GMV_SQL = with_revenue_sql(
    "SELECT order_month, category, gmv, orders FROM v_monthly_revenue_by_category"
)
