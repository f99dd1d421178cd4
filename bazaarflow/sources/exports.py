"""The nine raw marketplace exports: declared schemas and readers.

Exports arrive as Parquet or as CSV with a header row.  Money and timestamps
are raw text exactly as exported; cleaning happens in the staging plans.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarflow.operators.dedup import ROW_ORDER_COLUMNS, data_columns, with_row_order
from bazaarflow.sources.csvfiles import csv_columns, read_csv


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_S = T.StringType()
_I = T.IntegerType()
_D = T.DoubleType()

# Declared column names and types of each raw export, in export order.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        ("order_purchase_timestamp", _S),
        ("order_approved_at", _S),
        ("order_delivered_carrier_date", _S),
        ("order_delivered_customer_date", _S),
        ("order_estimated_delivery_date", _S),
    ),
    "order_items": _schema(
        ("order_id", _S),
        ("order_item_id", _I),
        ("product_id", _S),
        ("seller_id", _S),
        ("shipping_limit_date", _S),
        ("price", _S),
        ("freight_value", _S),
    ),
    "customers": _schema(
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _S),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
    "sellers": _schema(
        ("seller_id", _S),
        ("seller_zip_code_prefix", _S),
        ("seller_city", _S),
        ("seller_state", _S),
    ),
    "products": _schema(
        ("product_id", _S),
        ("product_category_name", _S),
        ("product_name_length", _I),
        ("product_description_length", _I),
        ("product_photos_qty", _I),
        ("product_weight_g", _I),
        ("product_length_cm", _I),
        ("product_height_cm", _I),
        ("product_width_cm", _I),
    ),
    "category_translation": _schema(
        ("product_category_name", _S),
        ("product_category_name_english", _S),
    ),
    "order_payments": _schema(
        ("order_id", _S),
        ("payment_sequential", _I),
        ("payment_type", _S),
        ("payment_installments", _I),
        ("payment_value", _S),
    ),
    "order_reviews": _schema(
        ("review_id", _S),
        ("order_id", _S),
        ("review_score", _I),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _S),
        ("review_answer_timestamp", _S),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", _S),
        ("geolocation_lat", _D),
        ("geolocation_lng", _D),
        ("geolocation_city", _S),
        ("geolocation_state", _S),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def required_columns(table: str) -> list[str]:
    """Columns the staging jobs need from ``table``."""
    return RAW_SCHEMAS[table].fieldNames()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def file_version(spark: SparkSession, path: str) -> str:
    """What changes when the single file at ``path`` is replaced; empty for a folder, which only grows."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    status = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p)
    return "" if status.isDirectory() else f"@{status.getModificationTime()}-{status.getLen()}"


def export_path(spark: SparkSession, source_dir: str, table: str) -> str | None:
    """The Parquet or CSV file (or folder) holding ``table`` under ``source_dir``."""
    base = source_dir.rstrip("/")
    for suffix in (".parquet", ".csv"):
        candidate = f"{base}/{table}{suffix}"
        if path_exists(spark, candidate):
            return candidate
    return None


def missing_exports(spark: SparkSession, source_dir: str, tables: Iterable[str] = RAW_TABLES) -> list[str]:
    """Names of the exports absent from ``source_dir``."""
    return [t for t in tables if export_path(spark, source_dir, t) is None]


#: Text that stands for a missing value in a CSV export.
MISSING_TEXT = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


class MissingColumnsError(ValueError):
    """Raised before anything is staged or written when an export lacks a required column."""


def declared_columns(found: DataFrame, table: str, csv: bool) -> DataFrame:
    """An export's rows with the declared types, found by name; extra columns follow, then what tells their position.

    In CSV, ``MISSING_TEXT`` reads as NULL.
    """
    declared = RAW_SCHEMAS[table]
    absent = [c for c in declared.fieldNames() if c not in found.columns]
    if absent:
        raise MissingColumnsError(f"raw export '{table}' lacks " + ", ".join(absent))
    extra = [c for c in data_columns(found) if c not in declared.fieldNames()]

    def value(name: str) -> Column:
        text = F.col(f"`{name}`")
        return F.when(~text.isin(*MISSING_TEXT), text) if csv else text

    typed = [value(f.name).try_cast(f.dataType).alias(f.name) for f in declared.fields]
    positions = [c for c in ROW_ORDER_COLUMNS if c in found.columns]
    return found.select(*typed, *(value(c).alias(c) for c in extra), *positions)


def read_export(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw export as ``declared_columns`` gives it, with each row's file position."""
    path = export_path(spark, source_dir, table)
    if path is None:
        raise FileNotFoundError(f"raw export '{table}' not found under {source_dir}")
    csv = path.endswith(".csv")
    found = read_csv(spark, path) if csv else with_row_order(spark.read.parquet(path))
    return declared_columns(found, table, csv)


def read_export_columns(spark: SparkSession, source_dir: str, table: str) -> list[str]:
    """The column names actually present in an export."""
    path = export_path(spark, source_dir, table)
    if path is None:
        raise FileNotFoundError(f"raw export '{table}' not found under {source_dir}")
    return csv_columns(spark, path) if path.endswith(".csv") else spark.read.parquet(path).columns


class Exports:
    """Lazily opened raw exports of one source folder, keyed by table name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = read_export(self.spark, self.source_dir, table)
        return self._frames[table]
