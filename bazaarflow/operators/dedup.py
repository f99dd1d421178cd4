"""Row-order recovery and deduplication operators.

DataFrames have no row order, yet raw exports define "first" as the earliest
row in file order.  :func:`with_row_order` records each row's position from
the scan itself (file path and row index of the Parquet file), so the choice
is the same under any partitioning and after any executor loss.

:func:`first_per_key` is written as ``row_number() == 1``, which Spark plans as
a *partial* ``WindowGroupLimit`` before the shuffle: every map task forwards at
most one row per key, so a key holding a third of all rows costs no more than
any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SOURCE_FILE = "_source_file"
SOURCE_ROW = "_source_row"
ROW_ORDER_COLUMNS = (SOURCE_FILE, SOURCE_ROW)


def source_file() -> Column:
    """The file a scanned row comes from; numbered part files sort by number."""
    path = F.col("_metadata.file_path")
    number = F.lpad(F.regexp_extract(path, r"/part-(\d+)", 1), 12, "0")
    return F.regexp_replace(path, F.lit(r"/part-\d+"), F.concat(F.lit("/part-"), number)).alias(SOURCE_FILE)


def with_row_order(df: DataFrame) -> DataFrame:
    """Add ``_source_file`` and ``_source_row`` giving each row's file position.

    Parquet scans expose an exact row index.  Other file scans fall back to
    the file path plus a monotonically increasing id, which follows split
    order within a file; in-memory frames use the id alone.  Numbered part
    files count by number, so the 100,000th follows the one before it.
    """
    if SOURCE_ROW in df.columns:
        return df
    if SOURCE_FILE in df.columns:  # a batch of a stream, whose files are each read in order
        return df.withColumn(SOURCE_ROW, F.monotonically_increasing_id())
    path = source_file()
    try:
        return df.select(
            "*",
            path,
            F.col("_metadata.row_index").alias(SOURCE_ROW),
        )
    except AnalysisException:
        pass
    try:
        return df.select(
            "*",
            path,
            F.monotonically_increasing_id().alias(SOURCE_ROW),
        )
    except AnalysisException:
        return df.select(
            "*", F.lit("").alias(SOURCE_FILE), F.monotonically_increasing_id().alias(SOURCE_ROW)
        )


def data_columns(df: DataFrame) -> list[str]:
    """Columns of ``df`` other than the row-order bookkeeping columns."""
    return [c for c in df.columns if c not in ROW_ORDER_COLUMNS]


def file_order() -> list[Column]:
    """Sort keys that reproduce file order."""
    return [F.col(SOURCE_FILE).asc(), F.col(SOURCE_ROW).asc()]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order_by``.

    Planned as a partial plus final ``WindowGroupLimit``, so skewed keys are
    reduced before the shuffle.
    """
    rn = "_first_per_key_rn"
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key in file order."""
    return first_per_key(with_row_order(df), keys, file_order())


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal in every data column (NULL equals NULL), keeping one copy.

    Runs as a hash aggregate on all columns with map-side partial
    aggregation, so repeated rows collapse before the shuffle.
    """
    cols = data_columns(df)
    return df.select(*cols).dropDuplicates(cols)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], ts: str, tie_breaker: str
) -> DataFrame:
    """Keep the row with the latest ``ts`` per key; a NULL ``ts`` ranks above every date.

    Remaining ties go to the greatest ``tie_breaker``.
    """
    return first_per_key(df, keys, [F.col(ts).desc_nulls_first(), F.col(tie_breaker).desc()])
