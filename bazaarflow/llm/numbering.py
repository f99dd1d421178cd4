"""Gapless numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, group: str, by: list[str], out: str, parts: int | None = None) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within each value of ``group``.

    A window over a whole group would move a hot group into one task.  Here a
    hash of the ``by`` columns deals each group into ``parts`` shares (by
    default the session's shuffle partitions), rows are numbered inside their
    share, and each share starts where the ones before it end.  Only the
    shares' sizes are summed across a group.  ``df`` is read twice, so pass a
    stored table.  Rows equal in all ``by`` columns take neighbouring numbers
    in any order; NULL is a group like any other.
    """
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_share", F.pmod(F.xxhash64(*by), F.lit(parts)).cast("int"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(F.col(group).alias("_group"), F.col("_share").alias("_part"))
        .agg(F.count(F.lit(1)).alias("_size"))
        .select("_group", "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    )
    place = F.row_number().over(Window.partitionBy(group, "_share").orderBy(*by))
    same = dealt[group].eqNullSafe(starts["_group"]) & (dealt["_share"] == starts["_part"])
    return (
        dealt.join(starts, same)
        .withColumn(out, F.col("_start") + place - 1)
        .drop("_share", "_group", "_part", "_start")
    )
