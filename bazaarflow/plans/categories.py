"""Categories: why they grow and which ones the same people buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.plans.revenue import category_growth, with_revenue_sql
from bazaarflow.sources.warehouse import materialize


def category_growth_causes(v1: DataFrame, window: int = 3) -> DataFrame:
    """Split each category's growth into the market's growth, its share of orders and the value of its orders.

    Categories, months and ``pct_change`` are those of ``category_growth``.
    Each factor compares the last ``window`` months with sales to the first;
    together they multiply to the growth.  Orders per month are counted for
    each category and for the whole market in one pass over the lines.
    """
    counted = materialize(
        v1.groupingSets([["order_month", "category"], ["order_month"]], "order_month", "category").agg(
            F.grouping("category").alias("whole_market"),
            F.sum("price").alias("gmv"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
    months = counted.filter(F.col("whole_market") == 0).drop("whole_market")
    market = counted.filter(F.col("whole_market") == 1).select(F.col("order_month").alias("month"), F.col("orders").alias("market"))
    series = Window.partitionBy("category")
    placed = (
        months.filter(F.col("category").isNotNull())
        .join(market, F.col("order_month").eqNullSafe(F.col("month")))
        .withColumn("from_first", F.row_number().over(series.orderBy(F.col("order_month").asc_nulls_last())))
        .withColumn("from_last", F.row_number().over(series.orderBy(F.col("order_month").desc_nulls_first())))
    )
    means = placed.groupBy("category").agg(
        *(
            F.avg(F.when(F.col(f"from_{end}") <= window, F.col(c).cast("double"))).alias(f"{end}_{c}")
            for end in ("first", "last")
            for c in ("gmv", "orders", "market")
        )
    )

    def factor(of: str, per: str | None = None):
        first, last = (F.col(f"{end}_{of}") / (F.col(f"{end}_{per}") if per else F.lit(1.0)) for end in ("first", "last"))
        return last / first

    return category_growth(months, window).join(means, "category").select(
        "category",
        "pct_change",
        factor("market").alias("market_factor"),
        factor("orders", "market").alias("share_factor"),
        factor("gmv", "orders").alias("order_value_factor"),
    )


def categories_bought_together(v1: DataFrame) -> DataFrame:
    """Pairs of categories that the same people bought, with how many people and how unusual that is.

    ``affinity`` above 1 means that the pair occurs more often than both
    categories' part in all pairs suggests.  Missing and unknown categories
    don't count.  People with equal sets of categories are counted first, so
    pairs are formed once per set; a set is never larger than the list of
    categories.
    """
    sets = (
        v1.filter(F.col("customer_unique_id").isNotNull() & (F.col("category") != "unknown"))
        .groupBy("customer_unique_id")
        .agg(F.array_sort(F.collect_set("category")).alias("categories"))
        .filter(F.size("categories") > 1)
        .groupBy("categories")
        .agg(F.count(F.lit(1)).alias("people"))
    )
    after = F.expr("slice(categories, place + 2, size(categories))")
    pairs = materialize(
        sets.select("people", "categories", F.posexplode("categories").alias("place", "category_a"))
        .select("people", "category_a", F.explode(after).alias("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.sum("people").alias("people"))
    )
    ends = pairs.select("people", F.explode(F.array("category_a", "category_b")).alias("category"))
    combined = ends.groupBy("category").agg(F.sum("people").cast("double").alias("n"))
    everything = pairs.agg((2.0 * F.sum("people")).alias("all"))
    return (
        pairs.join(combined.select(F.col("category").alias("category_a"), F.col("n").alias("a")), "category_a")
        .join(combined.select(F.col("category").alias("category_b"), F.col("n").alias("b")), "category_b")
        .crossJoin(F.broadcast(everything))
        .select("category_a", "category_b", "people", (F.col("people") * F.col("all") / (F.col("a") * F.col("b"))).alias("affinity"))
    )


# Reference SQL (DuckDB) over the raw exports ----------------------------------

CATEGORY_GROWTH_CAUSES_SQL = with_revenue_sql(
    """, market AS (SELECT order_month, count(DISTINCT order_id) AS market FROM v_order_revenue GROUP BY ALL),
months AS (
  SELECT v.category, v.gmv, v.orders, m.market,
    row_number() OVER (PARTITION BY category ORDER BY v.order_month NULLS LAST) AS f,
    row_number() OVER (PARTITION BY category ORDER BY v.order_month DESC NULLS FIRST) AS l
  FROM v_monthly_revenue_by_category v JOIN market m ON m.order_month IS NOT DISTINCT FROM v.order_month
)
SELECT category, any_value(pct_change) AS pct_change,
  sum(market) FILTER (l <= 3) / sum(market) FILTER (f <= 3) AS market_factor,
  sum(orders) FILTER (l <= 3) / sum(market) FILTER (l <= 3)
    / (sum(orders) FILTER (f <= 3) / sum(market) FILTER (f <= 3)) AS share_factor,
  CAST(sum(gmv) FILTER (l <= 3) AS DOUBLE) / sum(orders) FILTER (l <= 3)
    / (CAST(sum(gmv) FILTER (f <= 3) AS DOUBLE) / sum(orders) FILTER (f <= 3)) AS order_value_factor
FROM months JOIN v_category_growth USING (category) GROUP BY category"""
)

CATEGORIES_BOUGHT_TOGETHER_SQL = with_revenue_sql(
    """, has AS (SELECT DISTINCT customer_unique_id AS person, category FROM v_order_revenue WHERE category <> 'unknown'),
pairs AS (
  SELECT a.category AS category_a, b.category AS category_b, count(*) AS people
  FROM has a JOIN has b ON a.person = b.person AND a.category < b.category GROUP BY ALL
)
SELECT *, people * 2 * (SELECT sum(people) FROM pairs)
  / ((SELECT sum(people) FROM pairs q WHERE p.category_a IN (q.category_a, q.category_b))
   * (SELECT sum(people) FROM pairs q WHERE p.category_b IN (q.category_a, q.category_b))) AS affinity
FROM pairs p"""
)
