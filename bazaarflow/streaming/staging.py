"""Streaming staging: orders and reviews cleaned continuously from append-only streams.

Both jobs give, once their stream is fully read, exactly the batch staging
tables, whatever the batch boundaries and however often they are restarted:
progress and any operator state live in the checkpoint folder, and each sink
writes change-log folders replaced per batch id, so a replayed batch never
duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bazaarflow.functions import parse_timestamp
from bazaarflow.operators import with_row_order
from bazaarflow.operators.dedup import source_file
from bazaarflow.plans.staging import ORDER_TIMESTAMPS, STAGE_ORDER_REVIEWS_SQL, STAGE_ORDERS_SQL, stage_orders
from bazaarflow.sources.csvfiles import CSV_OPTIONS, csv_columns
from bazaarflow.sources.exports import RAW_SCHEMAS, declared_columns, is_directory
from bazaarflow.streaming.changelog import read_earliest, read_latest, write_batch

STAGED_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        *[T.StructField(c, T.TimestampNTZType()) for c in ORDER_TIMESTAMPS],
    ]
)

STAGED_REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("review_score", T.IntegerType()),
        T.StructField("review_comment_title", T.StringType()),
        T.StructField("review_comment_message", T.StringType()),
        T.StructField("review_creation_date", T.TimestampNTZType()),
        T.StructField("review_answer_timestamp", T.TimestampNTZType()),
    ]
)


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a raw export folder (or single file), Parquet or CSV, with its declared types and file positions.

    Files are taken in arrival order; ``max_files_per_trigger`` bounds a
    micro-batch.  A single file is streamed as its folder filtered to that
    file name, since a stream source watches a folder.  CSV files are known by
    the ending ``.csv`` of the path and share one header.
    """
    csv = path.rstrip("/").endswith(".csv")
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if csv:
        header = T.StructType([T.StructField(name, T.StringType()) for name in csv_columns(spark, path)])
        reader = spark.readStream.schema(header).option("header", True).options(**CSV_OPTIONS)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_directory(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        path = folder
    if csv:
        return declared_columns(reader.csv(path).select("*", source_file()), table, csv)
    return with_row_order(reader.parquet(path))


# Orders: first row seen per order id -------------------------------------------------


def run_stage_orders(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the orders stream into a change-log table (exactly once); process what is there.

    Each micro-batch is staged like a batch export, so its first row per order
    id in file order counts, and is appended to the change log.  The stream
    keeps no state: a known id's later rows lose when the table is read.
    """

    def stage(batch: DataFrame, batch_id: int) -> None:
        write_batch(stage_orders(batch).select(*STAGED_ORDER_SCHEMA.fieldNames()), table_path, batch_id)

    return (
        read_stream(spark, source, "shop_orders", max_files_per_trigger)
        .writeStream.foreachBatch(stage)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_staged_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """The maintained orders table: per order id, the first row of the earliest batch that had it."""
    return read_earliest(spark, table_path, ["order_id"], STAGED_ORDER_SCHEMA)


# Reviews: latest answered review per order ------------------------------------------


def latest_reviews_stream(raw_stream: DataFrame) -> DataFrame:
    """Per order, the best review so far under the staging rule, emitted when it changes.

    A streaming aggregate keeps one row per order in its state: the maximum
    by (answer time missing, answer time, review id), so a NULL answer time
    ranks above any date and the arrival order of reviews does not matter.
    """
    parsed = raw_stream.select(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        parse_timestamp("review_creation_date").alias("review_creation_date"),
        parse_timestamp("review_answer_timestamp").alias("review_answer_timestamp"),
    )
    rank = F.struct(
        F.col("review_answer_timestamp").isNull().alias("unanswered"),
        F.col("review_answer_timestamp").alias("answered"),
        F.col("review_id").alias("review_id"),
    )
    row = F.struct(*[F.col(c) for c in STAGED_REVIEW_SCHEMA.fieldNames()])
    return parsed.groupBy("order_id").agg(F.max_by(row, rank).alias("_best")).select("_best.*")


def run_latest_reviews(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the reviews stream, upserting changed orders into a change-log table."""
    stream = latest_reviews_stream(read_stream(spark, source, "order_reviews", max_files_per_trigger))
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, table_path, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_latest_reviews(spark: SparkSession, table_path: str) -> DataFrame:
    """The maintained reviews table: one row per order, the latest upsert."""
    return read_latest(spark, table_path, ["order_id"], STAGED_REVIEW_SCHEMA)


# Reference SQL (DuckDB): once caught up, the maintained tables equal batch staging.
STREAM_STAGE_ORDERS_SQL = STAGE_ORDERS_SQL
STREAM_LATEST_REVIEWS_SQL = STAGE_ORDER_REVIEWS_SQL
