"""Keyed tables maintained by streaming jobs, stored as a per-batch change log.

Each micro-batch writes the rows it changed into its own ``batch_id=N``
folder, replacing that folder if the batch is run again after a failure, so
a replayed batch never duplicates rows.  Reading the table keeps, per key, the
row of the latest or the earliest batch that wrote it (merge on read).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarflow.operators import first_per_key

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def read_changes(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """All change rows with their batch id; empty with ``schema`` before the first batch."""
    try:
        return spark.read.parquet(table_path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.IntegerType())]))


def read_latest(
    spark: SparkSession, table_path: str, keys: Sequence[str], schema: T.StructType, before: int | None = None
) -> DataFrame:
    """The maintained table: per key, the row written by the latest batch, or the latest one ``before`` a batch.

    A top-1 per key, reduced map-side before the shuffle.
    """
    changes = read_changes(spark, table_path, schema)
    if before is not None:
        changes = changes.filter(F.col(BATCH_COLUMN) < before)
    return first_per_key(changes, keys, [F.col(BATCH_COLUMN).desc()]).select(*schema.fieldNames())


def read_earliest(spark: SparkSession, table_path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The maintained table where a key's first row stays: per key, the row of the earliest batch."""
    changes = read_changes(spark, table_path, schema)
    return first_per_key(changes, keys, [F.col(BATCH_COLUMN).asc()]).select(*schema.fieldNames())
