"""Revenue views and the analyses built on them.

Revenue is item price only (no freight, no payments).  "Valid" orders are
those whose status is neither 'canceled' nor 'unavailable' (exact match; a
NULL status is not valid).  Months are 'yyyy-MM' labels; months without
sales are never filled, so "previous month" means the previous month with
sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.functions import micros_between, month_label, round_ratio
from bazaarflow.plans.model import Staged

INVALID_STATUSES = ("canceled", "unavailable")


def is_valid_status(col: str = "order_status"):
    """True for a non-NULL status other than 'canceled' and 'unavailable'."""
    return F.col(col).isNotNull() & ~F.col(col).isin(*INVALID_STATUSES)


def is_delivered_status(col: str = "order_status"):
    """True when the status is exactly 'delivered'."""
    return F.col(col) == "delivered"


def order_revenue(t: Staged) -> DataFrame:
    """One row per staged line of a valid order whose product and customer exist.

    The line table is the fact side; orders (with their customers) and products
    are joined by key and Spark picks each join's strategy from runtime sizes
    (with skewed product keys split by adaptive execution).
    """
    orders = t.known_orders.filter(is_valid_status()).select(
        "order_id", "order_status", "order_purchase_timestamp", "customer_state", "customer_unique_id"
    )
    items = t.order_items.select("order_id", "product_id", "seller_id", "price", "freight_value")
    products = t.products.select("product_id", F.col("product_category_name_english").alias("category"))
    return (
        items.join(orders, "order_id")
        .join(products, "product_id")
        .select(
            "order_id",
            "product_id",
            "seller_id",
            "price",
            "freight_value",
            "order_status",
            "order_purchase_timestamp",
            month_label("order_purchase_timestamp").alias("order_month"),
            "category",
            "customer_state",
            "customer_unique_id",
        )
    )


def _monthly_gmv(v1: DataFrame, keys: Sequence[str], series: Sequence[str]) -> DataFrame:
    agg = v1.groupBy(*keys).agg(
        F.sum("price").alias("gmv"),
        F.count_distinct("order_id").alias("orders"),
    )
    w = Window.partitionBy(*series).orderBy(F.col("order_month").asc_nulls_first())
    prev = F.lag("gmv").over(w)
    return agg.select(
        *keys,
        "gmv",
        "orders",
        (F.col("gmv").cast("double") / F.col("orders")).alias("aov"),
        prev.alias("prev_month_gmv"),
    ).withColumn(
        "mom_pct_change",
        round_ratio(
            F.col("gmv") - F.col("prev_month_gmv"), F.col("prev_month_gmv"), 1, scale=100, decimals=2
        ),
    )


def monthly_revenue_by_category(v1: DataFrame) -> DataFrame:
    """GMV, distinct orders and order value per (month, category), with change
    from the category's previous month with sales (1 place, NULL when the
    previous GMV is NULL or 0).  An order spanning categories counts in each.

    The lag window runs over the aggregate (one row per month and category),
    partitioned by category.
    """
    return _monthly_gmv(v1, ["order_month", "category"], ["category"])


def monthly_revenue_by_region(v1: DataFrame, states: Sequence[str] | None = None) -> DataFrame:
    """Monthly GMV per (state, month, category) with change from the previous
    month with sales of the same state and category.  ``states`` filters the
    output after the lag is computed, so it never changes a previous month.
    """
    out = _monthly_gmv(
        v1, ["customer_state", "order_month", "category"], ["customer_state", "category"]
    )
    if states is not None:
        out = out.filter(F.col("customer_state").isin(*states))
    return out


def regional_analysis(t: Staged) -> DataFrame:
    """Per buyer state over lines of delivered orders: distinct orders, order
    value, mean freight per line, freight-to-price ratio and mean delivery days.

    Metrics are weighted by line.  Everything is summed exactly (cents,
    microseconds) and each ratio is rounded once, half away from zero.
    """
    orders = t.known_orders.filter(is_delivered_status()).select(
        "order_id",
        "customer_state",
        micros_between("order_purchase_timestamp", "order_delivered_customer_date").alias("_micros"),
    )
    lines = t.order_items.select("order_id", "price", "freight_value").join(orders, "order_id")
    agg = lines.groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").alias("_price_sum"),
        F.count("price").alias("_price_n"),
        F.sum("freight_value").alias("_freight_sum"),
        F.count("freight_value").alias("_freight_n"),
        F.sum(F.col("_micros").cast("decimal(38,0)")).alias("_micros_sum"),
        F.count("_micros").alias("_micros_n"),
    )
    return agg.select(
        "customer_state",
        "orders",
        round_ratio(F.col("_price_sum"), F.col("orders"), 2, decimals=2).alias("aov"),
        round_ratio(F.col("_freight_sum"), F.col("_freight_n"), 2, decimals=2).alias("avg_freight"),
        round_ratio(
            F.col("_freight_sum") * F.col("_price_n"),
            F.col("_price_sum") * F.col("_freight_n"),
            3,
            decimals=2,
        ).alias("freight_ratio"),
        round_ratio(
            F.col("_micros_sum"), F.col("_micros_n") * F.lit(86_400_000_000), 1
        ).alias("avg_delivery_days"),
    )


def top_category_trend(v2: DataFrame, k: int = 10) -> DataFrame:
    """Monthly rows of the ``k`` non-NULL categories with the largest total GMV.

    The ranking runs on per-category totals (one row per category), then a
    semi-join keeps their monthly rows.
    """
    totals = v2.filter(F.col("category").isNotNull()).groupBy("category").agg(
        F.sum("gmv").alias("_total")
    )
    top = totals.orderBy(F.col("_total").desc(), F.col("category").asc()).limit(k).select("category")
    return v2.join(top, "category", "left_semi").select(*v2.columns).orderBy(
        F.col("order_month").asc_nulls_first(), "category"
    )


def category_growth(
    v2: DataFrame, window: int = 3, min_months: int = 6, min_first_gmv: float = 300
) -> DataFrame:
    """Mean GMV of each established category's first and last ``window`` months
    with sales, and the percentage change between them.

    Eligible categories have at least ``min_months`` distinct non-NULL months;
    a NULL month sorts last.  Kept when the first mean is at least
    ``min_first_gmv``.  Computed with two row numbers per category over the
    monthly aggregate.
    """
    rows = v2.filter(F.col("category").isNotNull())
    w_first = Window.partitionBy("category").orderBy(F.col("order_month").asc_nulls_last())
    w_last = Window.partitionBy("category").orderBy(F.col("order_month").desc_nulls_first())
    numbered = rows.select(
        "category",
        "order_month",
        F.col("gmv").cast("double").alias("_gmv"),
        F.row_number().over(w_first).alias("_rn_first"),
        F.row_number().over(w_last).alias("_rn_last"),
    )
    agg = numbered.groupBy("category").agg(
        F.count_distinct("order_month").alias("_months"),
        F.avg(F.when(F.col("_rn_first") <= window, F.col("_gmv"))).alias("first_3mo_avg_gmv"),
        F.avg(F.when(F.col("_rn_last") <= window, F.col("_gmv"))).alias("last_3mo_avg_gmv"),
    )
    return (
        agg.filter((F.col("_months") >= min_months) & (F.col("first_3mo_avg_gmv") >= min_first_gmv))
        .select(
            "category",
            "first_3mo_avg_gmv",
            "last_3mo_avg_gmv",
            (
                F.lit(100.0)
                * (F.col("last_3mo_avg_gmv") - F.col("first_3mo_avg_gmv"))
                / F.col("first_3mo_avg_gmv")
            ).alias("pct_change"),
        )
    )


def category_movers(growth: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` fastest-growing and ``k`` fastest-declining categories.

    The two lists are independent top-k selections and may overlap.
    """
    def pick(direction: str, order) -> DataFrame:
        w = Window.orderBy(order, F.col("category").asc())
        return (
            growth.orderBy(order, F.col("category").asc())
            .limit(k)
            .select(
                F.lit(direction).alias("direction"),
                F.row_number().over(w).cast("int").alias("list_position"),
                "category",
                "first_3mo_avg_gmv",
                "last_3mo_avg_gmv",
                "pct_change",
            )
        )

    return pick("growing", F.col("pct_change").desc()).unionByName(
        pick("declining", F.col("pct_change").asc())
    )


def regions_by_volume(v3: DataFrame, min_orders: int = 0) -> DataFrame:
    """Regional rows with at least ``min_orders`` orders, by orders descending."""
    return v3.filter(F.col("orders") >= min_orders).orderBy(
        F.col("orders").desc(), F.col("customer_state").asc_nulls_first()
    )


def costliest_regions(v3: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` states with the highest freight-to-price ratio, with delivery days and volume."""
    return (
        v3.filter(F.col("freight_ratio").isNotNull())
        .orderBy(F.col("freight_ratio").desc(), F.col("customer_state").asc_nulls_first())
        .limit(k)
        .select("customer_state", "freight_ratio", "avg_delivery_days", "orders")
    )


def dimension_values(df: DataFrame, col: str, drop_null: bool = True) -> DataFrame:
    """Sorted distinct values of ``col`` (NULL first when kept)."""
    out = df.select(col)
    if drop_null:
        out = out.filter(F.col(col).isNotNull())
    return out.distinct().orderBy(F.col(col).asc_nulls_first())


def revenue_trend(v2: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Monthly rows of chosen categories.

    By default the first five distinct non-NULL categories in code-point
    order; an empty list means every row, NULL category included.
    """
    if categories is None:
        first = (
            v2.filter(F.col("category").isNotNull())
            .select("category")
            .distinct()
            .orderBy("category")
            .limit(5)
        )
        return v2.join(first, "category", "left_semi").select(*v2.columns)
    if len(categories) == 0:
        return v2
    return v2.filter(F.col("category").isin(*categories))


# Reference SQL (DuckDB) over the raw exports ----------------------------------


def _revenue_ctes() -> str:
    from bazaarflow.plans.sqltext import micros, rround

    delivery = micros("order_purchase_timestamp", "order_delivered_customer_date")
    return f""",
v_order_revenue AS (
  SELECT i.order_id, i.product_id, i.seller_id, i.price, i.freight_value, o.order_status,
    o.order_purchase_timestamp, strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month,
    p.product_category_name_english AS category, c.customer_state, c.customer_unique_id
  FROM stg_order_items i JOIN stg_orders o ON o.order_id = i.order_id
  JOIN stg_products p ON p.product_id = i.product_id
  JOIN stg_customers c ON c.customer_id = o.customer_id
  WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable')
),
v_monthly_revenue_by_category AS (
  SELECT order_month, category, gmv, orders, CAST(gmv AS DOUBLE) / orders AS aov, prev_month_gmv,
    {rround('gmv - prev_month_gmv', 'prev_month_gmv', 1, 100, 2)} AS mom_pct_change
  FROM (SELECT *, lag(gmv) OVER (PARTITION BY category ORDER BY order_month ASC NULLS FIRST) AS prev_month_gmv
    FROM (SELECT order_month, category, CAST(sum(price) AS DECIMAL(28,2)) AS gmv,
      count(DISTINCT order_id) AS orders FROM v_order_revenue GROUP BY order_month, category))
),
v_regional_analysis AS (
  SELECT customer_state, count(DISTINCT i.order_id) AS orders,
    {rround('sum(price)', 'count(DISTINCT i.order_id)', 2, 1, 2)} AS aov,
    {rround('sum(freight_value)', 'count(freight_value)', 2, 1, 2)} AS avg_freight,
    {rround('sum(freight_value) * count(price)', 'sum(price) * count(freight_value)', 3, 1, 2)} AS freight_ratio,
    {rround(f'sum({delivery})', f'count({delivery}) * 86400000000', 1)} AS avg_delivery_days
  FROM stg_order_items i JOIN stg_orders o ON o.order_id = i.order_id
  JOIN stg_customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered'
  GROUP BY customer_state
),
v_category_growth AS (
  SELECT category, first_3mo_avg_gmv, last_3mo_avg_gmv,
    100.0 * (last_3mo_avg_gmv - first_3mo_avg_gmv) / first_3mo_avg_gmv AS pct_change
  FROM (SELECT category, count(DISTINCT order_month) AS months,
      avg(CASE WHEN rf <= 3 THEN CAST(gmv AS DOUBLE) END) AS first_3mo_avg_gmv,
      avg(CASE WHEN rl <= 3 THEN CAST(gmv AS DOUBLE) END) AS last_3mo_avg_gmv
    FROM (SELECT category, order_month, gmv,
        row_number() OVER (PARTITION BY category ORDER BY order_month ASC NULLS LAST) AS rf,
        row_number() OVER (PARTITION BY category ORDER BY order_month DESC NULLS FIRST) AS rl
      FROM v_monthly_revenue_by_category WHERE category IS NOT NULL)
    GROUP BY category)
  WHERE months >= 6 AND first_3mo_avg_gmv >= 300
)
"""


REVENUE_CTES = _revenue_ctes()


def with_revenue_sql(body: str) -> str:
    """Reference SQL: the staged tables and revenue views, then ``body``."""
    from bazaarflow.plans.staging import STAGING_SQL

    return STAGING_SQL + REVENUE_CTES + body


def _mom_sql() -> str:
    from bazaarflow.plans.sqltext import rround

    return rround("gmv - prev_month_gmv", "prev_month_gmv", 1, 100, 2)


ORDER_REVENUE_SQL = with_revenue_sql("SELECT * FROM v_order_revenue")
MONTHLY_REVENUE_BY_CATEGORY_SQL = with_revenue_sql("SELECT * FROM v_monthly_revenue_by_category")
REGIONAL_ANALYSIS_SQL = with_revenue_sql("SELECT * FROM v_regional_analysis")
TOP_CATEGORY_TREND_SQL = with_revenue_sql(
    """SELECT m.* FROM v_monthly_revenue_by_category m
WHERE m.category IN (SELECT category FROM v_monthly_revenue_by_category WHERE category IS NOT NULL
  GROUP BY category ORDER BY sum(gmv) DESC, category ASC LIMIT 10)"""
)
CATEGORY_GROWTH_SQL = with_revenue_sql("SELECT * FROM v_category_growth")
CATEGORY_MOVERS_SQL = with_revenue_sql(
    """SELECT 'growing' AS direction,
  CAST(row_number() OVER (ORDER BY pct_change DESC, category) AS INTEGER) AS list_position, *
FROM (SELECT * FROM v_category_growth ORDER BY pct_change DESC, category LIMIT 5)
UNION ALL
SELECT 'declining', CAST(row_number() OVER (ORDER BY pct_change ASC, category) AS INTEGER), *
FROM (SELECT * FROM v_category_growth ORDER BY pct_change ASC, category LIMIT 5)"""
)
REGIONS_BY_VOLUME_SQL = with_revenue_sql(
    "SELECT * FROM v_regional_analysis ORDER BY orders DESC, customer_state ASC NULLS FIRST"
)
COSTLIEST_REGIONS_SQL = with_revenue_sql(
    """SELECT customer_state, freight_ratio, avg_delivery_days, orders FROM v_regional_analysis
WHERE freight_ratio IS NOT NULL ORDER BY freight_ratio DESC, customer_state LIMIT 5"""
)
CATEGORY_VALUES_SQL = with_revenue_sql(
    "SELECT DISTINCT category FROM v_monthly_revenue_by_category WHERE category IS NOT NULL ORDER BY category"
)
REVENUE_TREND_SQL = with_revenue_sql(
    """SELECT * FROM v_monthly_revenue_by_category WHERE category IN (
  SELECT DISTINCT category FROM v_monthly_revenue_by_category WHERE category IS NOT NULL
  ORDER BY category LIMIT 5)"""
)
MONTHLY_REVENUE_BY_REGION_SQL = with_revenue_sql(
    f"""SELECT customer_state, order_month, category, gmv, orders, CAST(gmv AS DOUBLE) / orders AS aov,
  prev_month_gmv, {_mom_sql()} AS mom_pct_change
FROM (SELECT *, lag(gmv) OVER (PARTITION BY customer_state, category ORDER BY order_month ASC NULLS FIRST)
    AS prev_month_gmv
  FROM (SELECT customer_state, order_month, category, CAST(sum(price) AS DECIMAL(28,2)) AS gmv,
    count(DISTINCT order_id) AS orders FROM v_order_revenue GROUP BY customer_state, order_month, category))"""
)
STATE_VALUES_SQL = with_revenue_sql(
    "SELECT DISTINCT customer_state FROM stg_customers ORDER BY customer_state NULLS FIRST"
)
