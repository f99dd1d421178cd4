"""Live review scores per seller from CSV review files that keep arriving.

The stream only watches for new files.  Each batch reads them by their own
headers, finds the orders whose chosen review changes, and adds the difference
to the scores of the sellers on these orders.  Sums are whole numbers, so the
scores don't depend on the order or grouping of the files, and a file that
arrives again changes nothing.

Three tables are kept: the delivered lines per order and seller (fixed), the
chosen review per order, and the score per seller.  A batch compares its orders
with the stored reviews by a join on the order id, which reads three narrow
columns of them; let more files gather per batch where that takes long.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from bazaarflow.plans.model import Staged
from bazaarflow.plans.revenue import is_delivered_status
from bazaarflow.plans.staging import STAGING_SQL, stage_order_reviews
from bazaarflow.sources.csvfiles import read_csv
from bazaarflow.sources.exports import declared_columns
from bazaarflow.sources.warehouse import read_table, write_table
from bazaarflow.streaming.changelog import read_latest, write_batch

FILES = "path string, modificationTime timestamp, length long, content binary"

CHOSEN_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("review_score", T.IntegerType()),
        T.StructField("review_answer_timestamp", T.TimestampNTZType()),
        T.StructField("review_id", T.StringType()),
    ]
)

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("seller_id", T.StringType()),
        T.StructField("scored_lines", T.LongType()),
        T.StructField("total_score", T.LongType()),
    ]
)


def store_delivered_lines(t: Staged, root: str) -> None:
    """Store how many delivered lines each seller has on each order, which the scores are weighted by."""
    delivered = t.orders.filter(is_delivered_status()).select("order_id")
    lines = t.order_items.join(delivered, "order_id").groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("lines"))
    write_table(lines, root, "lines")


def _first_line(spark: SparkSession, path: str) -> str | None:
    """A file's first line, read without starting a job."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p)
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()


def _read_reviews(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The raw reviews of CSV files whose columns may stand in different orders."""
    by_header = defaultdict(list)
    for path in paths:
        by_header[_first_line(spark, path)].append(path)
    parts = [declared_columns(read_csv(spark, same), "order_reviews", csv=True) for same in by_header.values()]
    reviews = parts[0]
    for part in parts[1:]:
        reviews = reviews.unionByName(part, allowMissingColumns=True)
    return reviews


def _rank(prefix: str = ""):
    """What the staging rule for reviews prefers: no answer time, then the latest, then the greatest id.

    The score decides between reviews that are otherwise equal, so that their
    order of arrival doesn't.
    """
    answered, number, score = (F.col(prefix + c) for c in ("review_answer_timestamp", "review_id", "review_score"))
    return F.struct(answered.isNull().alias("unanswered"), answered.alias("answered"), number.alias("id"), score.alias("score"))


def update_scores(spark: SparkSession, paths: list[str], batch_id: int, root: str) -> None:
    """Add the reviews of some files to the stored scores, replacing an earlier attempt of the same batch."""
    columns = CHOSEN_SCHEMA.fieldNames()
    new = stage_order_reviews(_read_reviews(spark, paths)).select(*columns)
    known = read_latest(spark, f"{root}/reviews", ["order_id"], CHOSEN_SCHEMA, before=batch_id)
    known = known.select("order_id", *(F.col(c).alias(f"old_{c}") for c in columns[1:]), F.lit(True).alias("known"))
    changed = new.join(known, "order_id", "left").filter(F.col("known").isNull() | (_rank() > _rank("old_")))
    write_batch(changed.select(*columns, "old_review_score"), f"{root}/reviews", batch_id)

    stored = spark.read.parquet(f"{root}/reviews/batch_id={batch_id}")
    score, old = F.col("review_score"), F.col("old_review_score")
    count = score.isNotNull().cast("long") - old.isNotNull().cast("long")
    gained = F.coalesce(score, F.lit(0)) - F.coalesce(old, F.lit(0))
    gains = read_table(spark, root, "lines").join(stored, "order_id").select(
        "seller_id",
        (F.col("lines") * count).alias("scored_lines"),
        (F.col("lines") * gained).alias("total_score"),
        F.lit(True).alias("touched"),
    )
    before = read_latest(spark, f"{root}/totals", ["seller_id"], TOTALS_SCHEMA, before=batch_id)
    totals = (
        before.withColumn("touched", F.lit(False))
        .unionByName(gains)
        .groupBy("seller_id")
        .agg(F.sum("scored_lines").alias("scored_lines"), F.sum("total_score").alias("total_score"), F.max("touched").alias("touched"))
    )
    write_batch(totals.filter("touched").drop("touched"), f"{root}/totals", batch_id)


def run_live_seller_scores(
    spark: SparkSession, incoming: str, root: str, checkpoint: str, max_files_per_trigger: int = 100
) -> StreamingQuery:
    """Score the review files that arrived in ``incoming`` since the last run; needs :func:`store_delivered_lines`.

    Each batch takes up to ``max_files_per_trigger`` files, whose names and
    headers pass through the driver.
    """

    def update(files: DataFrame, batch_id: int) -> None:
        paths = sorted(r["path"] for r in files.collect())
        if paths:
            update_scores(spark, paths, batch_id, root)

    return (
        spark.readStream.format("binaryFile")
        .schema(FILES)
        .option("pathGlobFilter", "*.csv")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(incoming)
        .select("path")
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_live_seller_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per seller with a scored line: such lines and their mean review score, as of the last batch."""
    totals = read_latest(spark, f"{root}/totals", ["seller_id"], TOTALS_SCHEMA).filter(F.col("scored_lines") > 0)
    return totals.select("seller_id", "scored_lines", (F.col("total_score") / F.col("scored_lines")).alias("avg_review_score"))


# Reference SQL (DuckDB): once caught up, the scores are those of the staged reviews.
LIVE_SELLER_SCORES_SQL = STAGING_SQL + """
SELECT seller_id, count(review_score) AS scored_lines, avg(review_score) AS avg_review_score
FROM stg_order_items JOIN stg_orders USING (order_id) JOIN stg_order_reviews USING (order_id)
WHERE order_status = 'delivered' GROUP BY seller_id HAVING count(review_score) > 0"""
