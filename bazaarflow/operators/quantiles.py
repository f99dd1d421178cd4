"""Equal-frequency buckets from exact or approximate quantile edges.

The edges are a one-row aggregate (a fixed number of doubles), so joining
them back is a broadcast of bounded size.  Buckets are right-closed, the first
also holds the minimum, repeated edges merge, and NULL values get no bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.sources.warehouse import materialize


def quantile_probs(q: int) -> list[float]:
    """The probabilities 0, 1/q, ..., 1."""
    return [i / q for i in range(q + 1)]


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """One row with an array per column of ``cols``: its quantiles at ``probs``, interpolated as by ``percentile``.

    ``percentile`` merges all distinct values in one task.  Here rows are
    counted per value, and the values are dealt into ranges that tasks share.
    The ranges' totals tell which of them hold the wanted ranks, and only those
    are searched.  NULLs don't count; a column without values gives NULLs.
    """
    named = F.array(*(F.struct(F.lit(i).alias("col"), F.col(c).cast("double").alias("value")) for i, c in enumerate(cols)))
    counted = df.select(F.inline(named)).filter(F.col("value").isNotNull()).groupBy("col", "value").agg(F.count(F.lit(1)).alias("n"))
    dealt = materialize(counted.repartitionByRange("col", "value").withColumn("range", F.spark_partition_id()))

    before = Window.partitionBy("col").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("col")
    ranges = (
        dealt.groupBy("col", "range")
        .agg(F.sum("n").alias("size"))
        .select("col", "range", "size", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("begun"), F.sum("size").over(whole).alias("total"))
    )
    position = F.col("prob") * (F.col("total") - 1)
    ends = F.array(*(F.struct(f(position).cast("long").alias("rank"), F.lit(e).alias("end")) for e, f in (("low", F.floor), ("high", F.ceil))))
    wanted = (
        ranges.select("*", F.posexplode(F.lit([float(p) for p in probs])).alias("at", "prob"))
        .select("col", "range", "size", "begun", "at", position.alias("position"), F.inline(ends))
        .filter((F.col("rank") >= F.col("begun")) & (F.col("rank") < F.col("begun") + F.col("size")))
    )
    upto = Window.partitionBy("col", "range").orderBy("value")
    searched = dealt.join(wanted.select("col", "range").distinct(), ["col", "range"], "left_semi").withColumn(
        "upto", F.sum("n").over(upto)
    )
    rank = F.col("rank") - F.col("begun")
    found = (
        wanted.join(searched, ["col", "range"])
        .filter((rank < F.col("upto")) & (rank >= F.col("upto") - F.col("n")))
        .groupBy("col", "at", "position")
        .agg(*(F.max(F.when(F.col("end") == e, F.col("value"))).alias(e) for e in ("low", "high")))
    )
    between = (F.ceil("position") - F.col("position")) * F.col("low") + (F.col("position") - F.floor("position")) * F.col("high")
    value = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(between)
    return found.agg(
        *(
            F.array(*(F.max(F.when((F.col("col") == i) & (F.col("at") == at), value)) for at in range(len(probs)))).alias(c)
            for i, c in enumerate(cols)
        )
    )


def exact_edges(df: DataFrame, col: str, q: int) -> DataFrame:
    """One row, column ``edges``: interpolated percentiles at 0, 1/q, ..., 1, deduplicated."""
    return exact_quantiles(df, [col], quantile_probs(q)).select(F.array_distinct(col).alias("edges"))


def approx_edges(df: DataFrame, col: str, q: int, accuracy: int = 10_000) -> DataFrame:
    """One row, column ``edges``: exact minimum and maximum, approximate inner edges.

    ``percentile_approx`` merges fixed-size sketches, so any number of rows is
    summarised in bounded memory; its rank error is at most ``1/accuracy`` of
    the row count.
    """
    value = F.col(col).cast("double")
    inner = [i / q for i in range(1, q)]
    return df.filter(F.col(col).isNotNull()).agg(
        F.array_distinct(
            F.array_sort(
                F.concat(
                    F.array(F.min(value)),
                    F.percentile_approx(value, inner, accuracy),
                    F.array(F.max(value)),
                )
            )
        ).alias("edges")
    )


def assign_buckets(df: DataFrame, col: str, edges: DataFrame) -> DataFrame:
    """Add ``value_bucket``, ``bucket_low`` and ``bucket_high`` from one row of ``edges``.

    The bucket of v is the number of edges strictly below v, at least 1, so
    values equal to an edge fall into the lower bucket.  With a single edge
    (all values equal) there is one bucket whose bounds are that value.
    """
    value = F.col(col).cast("double")
    below = F.size(F.filter(F.col("edges"), lambda e: e < value))
    bucket = F.greatest(F.lit(1), below)
    one_edge = F.size(F.col("edges")) == 1
    return (
        df.filter(F.col(col).isNotNull())
        .crossJoin(F.broadcast(edges))
        .withColumn("value_bucket", bucket.cast("int"))
        .withColumn("bucket_low", F.element_at(F.col("edges"), F.col("value_bucket")))
        .withColumn(
            "bucket_high",
            F.when(one_edge, F.element_at(F.col("edges"), 1)).otherwise(
                F.element_at(F.col("edges"), F.col("value_bucket") + 1)
            ),
        )
        .drop("edges")
    )


def quantile_buckets(df: DataFrame, col: str, q: int = 5, approx: bool = False) -> DataFrame:
    """Assign each non-NULL value of ``col`` to an equal-frequency bucket."""
    edges = approx_edges(df, col, q) if approx else exact_edges(df, col, q)
    return assign_buckets(df, col, edges)
