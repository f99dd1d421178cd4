"""Read large CSV files in many tasks, although quoted values may hold line breaks.

A line break ends a record unless an odd number of quotes stands before it.
One pass counts the quotes of each block of a file, which tells whether the
next block begins inside a value.  Then every task puts its own lines together
to records.  Only records that run on over a block's end, at most one per
block, are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarflow.operators.dedup import SOURCE_FILE, SOURCE_ROW, source_file

#: Quotes inside a value are doubled, line breaks and spaces belong to it.
CSV_OPTIONS = {"escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}
PIECES = f"{SOURCE_FILE} string, block long, number long, begins boolean, ends boolean, record string"


def csv_columns(spark: SparkSession, path: str | list[str]) -> list[str]:
    """The column names in the header of the CSV file or folder."""
    return spark.read.option("header", True).options(**CSV_OPTIONS).csv(path).columns


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each block and the parts of records at its ends, from its lines in order."""
    schema = pa.schema([(SOURCE_FILE, pa.string()), ("block", pa.int64()), ("number", pa.int64()), ("begins", pa.bool_()), ("ends", pa.bool_()), ("record", pa.string())])
    at: tuple[str, int] | None = None
    lines: list[str] = []
    number, begins, quoted = 0, True, False
    for batch in batches:
        found = []
        for file, block, inside, line in zip(*(column.to_pylist() for column in batch.columns)):
            if (file, block) != at:
                if lines:
                    found.append((*at, number, begins, False, "\n".join(lines)))
                at, lines, number, begins, quoted = (file, block), [], 0, not inside, inside
            lines.append(line)
            quoted ^= line.count('"') % 2 == 1
            if not quoted:
                found.append((*at, number, begins, True, "\n".join(lines)))
                lines, number, begins = [], number + 1, True
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
    if lines:
        last = (*at, number, begins, False, "\n".join(lines))
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(last, schema)], schema=schema)


def csv_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``(record, _source_file, _source_row)``: the text of each record, headers included, and its place in file order."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        source_file(), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")
    )
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    before = Window.partitionBy(SOURCE_FILE).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy(SOURCE_FILE, "block")
        .agg(F.sum(quotes).alias("quotes"))
        .select(SOURCE_FILE, "block", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("inside"))
    )
    # a row per block of a file: a few MB for each TB of input, and this join keeps the lines' order
    placed = lines.join(F.broadcast(blocks), [SOURCE_FILE, "block"]).select(SOURCE_FILE, "block", "inside", "line")
    pieces = placed.mapInArrow(_pieces, PIECES)
    whole = F.col("begins") & F.col("ends")
    upto = Window.partitionBy(SOURCE_FILE).orderBy("block", "number")
    joined = (
        pieces.filter(~whole)
        .withColumn("of", F.sum(F.col("begins").cast("int")).over(upto))
        .groupBy(SOURCE_FILE, "of")
        .agg(F.array_sort(F.collect_list(F.struct("block", "number", "record"))).alias("parts"))
        .select(SOURCE_FILE, F.col("parts")[0]["block"].alias("block"), F.col("parts")[0]["number"].alias("number"), F.array_join("parts.record", "\n").alias("record"))
    )
    # a block has fewer records than bytes, so numbers never reach the next block's
    row = (F.col("block") + F.col("number")).alias(SOURCE_ROW)
    records = pieces.filter(whole).select(SOURCE_FILE, "block", "number", "record").unionByName(joined)
    return records.select(F.regexp_replace("record", "\r\\z", "").alias("record"), SOURCE_FILE, row)


def read_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A CSV file or folder, or several, as text columns named by the header, with each row's place in file order.

    Values are unchanged; empty ones are NULL.  Every file has the same header.
    """
    names = csv_columns(spark, path)
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    fields = F.from_csv("record", F.lit(schema), CSV_OPTIONS).alias("fields")
    rows = csv_records(spark, path).filter((F.col(SOURCE_ROW) > 0) & (F.col("record") != "")).select(fields, SOURCE_FILE, SOURCE_ROW)
    return rows.select(*(F.col(f"fields.c{i}").alias(name) for i, name in enumerate(names)), SOURCE_FILE, SOURCE_ROW)
