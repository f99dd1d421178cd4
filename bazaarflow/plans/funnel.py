"""Order funnel: one row per order with five stage flags, and its summaries.

Stages are not nested: each flag tests its own timestamp (or a review), so a
later stage can count more orders than an earlier one.  Lags run from the
previous stage, so they can be negative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.functions import days_between, micros_between, month_label, round_ratio
from bazaarflow.operators import exact_quantiles, first_per_key
from bazaarflow.plans.model import Staged

STAGES = ("placed", "approved", "shipped", "delivered", "reviewed")
STAGE_LABELS = ("Placed", "Approved", "Shipped", "Delivered", "Reviewed")
LAGS = ("days_to_approved", "days_to_shipped", "days_to_delivered", "days_to_reviewed")


def _flag(c: str):
    return F.when(F.col(c).isNotNull(), 1).otherwise(0).cast("int")


def dearest_line_category(v1: DataFrame) -> DataFrame:
    """Per order: the category of its highest-priced line, ties to the smaller category.

    A top-1 per key, reduced map-side before the shuffle.
    """
    top = first_per_key(
        v1.select("order_id", "price", "category"),
        ["order_id"],
        [F.col("price").desc(), F.col("category").asc()],
    )
    return top.select("order_id", "category")


def order_funnel_stages(t: Staged, v1: DataFrame) -> DataFrame:
    """One row per staged order of any status whose customer exists."""
    orders = t.known_orders.select(
        "order_id",
        "customer_state",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    )
    reviews = t.order_reviews.select("order_id", "review_creation_date", F.lit(1).alias("_has_review"))
    return (
        orders.join(dearest_line_category(v1), "order_id", "left")
        .join(reviews, "order_id", "left")
        .select(
            "order_id",
            "customer_state",
            "category",
            "order_purchase_timestamp",
            F.lit(1).cast("int").alias("placed"),
            _flag("order_approved_at").alias("approved"),
            _flag("order_delivered_carrier_date").alias("shipped"),
            _flag("order_delivered_customer_date").alias("delivered"),
            _flag("_has_review").alias("reviewed"),
            days_between("order_purchase_timestamp", "order_approved_at").alias("days_to_approved"),
            days_between("order_approved_at", "order_delivered_carrier_date").alias("days_to_shipped"),
            days_between("order_delivered_carrier_date", "order_delivered_customer_date").alias(
                "days_to_delivered"
            ),
            days_between("order_delivered_customer_date", "review_creation_date").alias(
                "days_to_reviewed"
            ),
            # Exact lags for rounded means; dropped by the public column list.
            micros_between("order_purchase_timestamp", "order_approved_at").alias("_us_approved"),
            micros_between("order_approved_at", "order_delivered_carrier_date").alias("_us_shipped"),
            micros_between("order_delivered_carrier_date", "order_delivered_customer_date").alias(
                "_us_delivered"
            ),
            micros_between("order_delivered_customer_date", "review_creation_date").alias(
                "_us_reviewed"
            ),
        )
    )


FUNNEL_COLUMNS = [
    "order_id",
    "customer_state",
    "category",
    "order_purchase_timestamp",
    *STAGES,
    *LAGS,
]


def public(v7: DataFrame) -> DataFrame:
    """The funnel view's published columns."""
    return v7.select(*FUNNEL_COLUMNS)


def _summary_aggs() -> list:
    return [
        F.sum("placed").cast("long").alias("n_placed"),
        F.sum("approved").cast("long").alias("n_approved"),
        F.sum("shipped").cast("long").alias("n_shipped"),
        F.sum("delivered").cast("long").alias("n_delivered"),
        F.sum("reviewed").cast("long").alias("n_reviewed"),
        F.sum(F.col("delivered") * F.col("reviewed")).cast("long").alias("_delivered_reviewed"),
        *[F.sum(F.col(f"_us_{s}").cast("decimal(38,0)")).alias(f"_us_sum_{s}") for s in STAGES[1:]],
        *[F.count(f"_us_{s}").alias(f"_us_n_{s}") for s in STAGES[1:]],
    ]


def _pct(a: str, b: str):
    return round_ratio(F.col(a), F.col(b), 2, scale=100)


def _summary_columns() -> list:
    return [
        "n_placed",
        "n_approved",
        "n_shipped",
        "n_delivered",
        "n_reviewed",
        _pct("n_approved", "n_placed").alias("pct_approved"),
        _pct("n_shipped", "n_approved").alias("pct_shipped_of_approved"),
        _pct("n_delivered", "n_shipped").alias("pct_delivered_of_shipped"),
        _pct("_delivered_reviewed", "n_delivered").alias("pct_reviewed_of_delivered"),
        _pct("n_reviewed", "n_placed").alias("pct_reviewed_of_placed"),
        *[
            round_ratio(
                F.col(f"_us_sum_{s}"), F.col(f"_us_n_{s}") * F.lit(86_400_000_000), 2
            ).alias(f"avg_days_to_{s}")
            for s in STAGES[1:]
        ],
    ]


def funnel_summary(v7: DataFrame) -> DataFrame:
    """One row: stage counts, step conversion rates (0-100, 2 places, NULL on a
    zero denominator) and mean days between stages (2 places).

    Only reviewed-of-delivered is gated (its numerator counts orders both
    delivered and reviewed), so the other step rates can exceed 100.
    """
    return v7.agg(*_summary_aggs()).select(*_summary_columns())


def funnel_summary_by(v7: DataFrame, by: str, source=None) -> DataFrame:
    """The funnel summary per group of ``by``; a NULL group is kept."""
    key = F.col(by) if source is None else source.alias(by)
    return v7.groupBy(key).agg(*_summary_aggs()).select(by, *_summary_columns())


def funnel_summary_by_month(v7: DataFrame) -> DataFrame:
    """The funnel summary per purchase month."""
    return funnel_summary_by(v7, "purchase_month", month_label("order_purchase_timestamp"))


def funnel_stage_counts(v7: DataFrame, category: str | None = None) -> DataFrame:
    """Five ordered (stage, count) rows, overall or for one category; zeros when empty."""
    rows = v7 if category is None else v7.filter(F.col("category") == category)
    totals = rows.agg(*[F.coalesce(F.sum(s), F.lit(0)).cast("long").alias(s) for s in STAGES])
    stack = ", ".join(f"{i + 1}, '{label}', {s}" for i, (s, label) in enumerate(zip(STAGES, STAGE_LABELS)))
    return totals.selectExpr(f"stack(5, {stack}) as (stage_order, stage, orders)").select(
        F.col("stage_order").cast("int"), "stage", F.col("orders").cast("long")
    )


def category_funnel_counts(v7: DataFrame) -> DataFrame:
    """Five stage counts for every non-NULL category in one pass."""
    totals = v7.filter(F.col("category").isNotNull()).groupBy("category").agg(
        *[F.sum(s).cast("long").alias(s) for s in STAGES]
    )
    stack = ", ".join(f"{i + 1}, '{label}', {s}" for i, (s, label) in enumerate(zip(STAGES, STAGE_LABELS)))
    return totals.selectExpr("category", f"stack(5, {stack}) as (stage_order, stage, orders)").select(
        "category", F.col("stage_order").cast("int"), "stage", F.col("orders").cast("long")
    )


def _rate_table(v7: DataFrame, key: str, rates: Sequence[str], min_orders: int, k: int) -> DataFrame:
    agg = v7.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(F.col(r).cast("double")).alias(f"pct_{r}") for r in rates]
    )
    return (
        agg.filter(F.col("n") >= min_orders)
        .orderBy(F.col("pct_delivered").asc(), F.col(key).asc())
        .limit(k)
    )


def funnel_by_category(v7: DataFrame, min_orders: int = 100, k: int = 10) -> DataFrame:
    """Categories with at least ``min_orders`` orders and the lowest delivered
    share; shares are 0-1 fractions of placed orders, unrounded."""
    return _rate_table(v7, "category", ["delivered", "reviewed"], min_orders, k)


def funnel_by_state(v7: DataFrame, min_orders: int = 100, k: int = 10) -> DataFrame:
    """Buyer states with at least ``min_orders`` orders and the lowest delivered share."""
    return _rate_table(v7, "customer_state", ["delivered"], min_orders, k)


def stage_crosstab(v7: DataFrame, a: str = "delivered", b: str = "reviewed") -> DataFrame:
    """Counts of orders per combination of two stage flags."""
    if a not in STAGES or b not in STAGES:
        raise ValueError(f"flags must be among {STAGES}")
    return (
        v7.groupBy(F.col(a).alias("flag_a"), F.col(b).alias("flag_b"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("flag_a", "flag_b")
    )


def funnel_bottleneck(v7: DataFrame) -> DataFrame:
    """The consecutive pair of stages with the largest drop in count, ties to the earlier pair."""
    totals = v7.agg(*[F.coalesce(F.sum(s), F.lit(0)).cast("long").alias(s) for s in STAGES])
    pairs = ", ".join(
        f"{i}, '{STAGE_LABELS[i]}', '{STAGE_LABELS[i + 1]}', {STAGES[i]}, {STAGES[i + 1]}"
        for i in range(4)
    )
    steps = totals.selectExpr(f"stack(4, {pairs}) as (_pos, from_stage, to_stage, from_orders, to_orders)")
    return (
        steps.withColumn("count_drop", F.col("from_orders") - F.col("to_orders"))
        .orderBy(F.col("count_drop").desc(), "_pos")
        .limit(1)
        .select(
            "from_stage",
            "to_stage",
            F.col("from_orders").cast("long"),
            F.col("to_orders").cast("long"),
            F.col("count_drop").cast("long"),
        )
    )


def funnel_median_lags(v7: DataFrame, approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Median of each stage lag over its non-NULL values (negative lags included).

    ``approx`` uses fixed-size sketches whose rank error is at most
    ``1/accuracy``.
    """
    if approx:
        medians = {c: F.percentile_approx(F.col(c), 0.5, accuracy) for c in LAGS}
        return v7.agg(*(m.cast("double").alias(f"median_{c}") for c, m in medians.items()))
    return exact_quantiles(v7, LAGS, [0.5]).select(*(F.col(c)[0].alias(f"median_{c}") for c in LAGS))


# Reference SQL (DuckDB) over the raw exports ----------------------------------


def _funnel_ctes() -> str:
    from bazaarflow.plans.sqltext import micros

    lags = {
        "approved": ("o.order_purchase_timestamp", "o.order_approved_at"),
        "shipped": ("o.order_approved_at", "o.order_delivered_carrier_date"),
        "delivered": ("o.order_delivered_carrier_date", "o.order_delivered_customer_date"),
        "reviewed": ("o.order_delivered_customer_date", "r.review_creation_date"),
    }
    days = ",\n    ".join(f"{micros(a, b)} / 86400000000.0 AS days_to_{s}" for s, (a, b) in lags.items())
    exact = ",\n    ".join(f"{micros(a, b)} AS us_{s}" for s, (a, b) in lags.items())
    return f""",
dearest_line AS (
  SELECT order_id, category FROM (
    SELECT order_id, category,
      row_number() OVER (PARTITION BY order_id ORDER BY price DESC, category ASC) AS _k
    FROM v_order_revenue) WHERE _k = 1
),
funnel_rows AS (
  SELECT o.order_id, c.customer_state, d.category, o.order_purchase_timestamp,
    CAST(1 AS INTEGER) AS placed,
    CAST(o.order_approved_at IS NOT NULL AS INTEGER) AS approved,
    CAST(o.order_delivered_carrier_date IS NOT NULL AS INTEGER) AS shipped,
    CAST(o.order_delivered_customer_date IS NOT NULL AS INTEGER) AS delivered,
    CAST(r.review_id IS NOT NULL AS INTEGER) AS reviewed,
    {days},
    {exact}
  FROM stg_orders o JOIN stg_customers c ON c.customer_id = o.customer_id
  LEFT JOIN dearest_line d ON d.order_id = o.order_id
  LEFT JOIN stg_order_reviews r ON r.order_id = o.order_id
)
"""


def _summary_sql() -> str:
    from bazaarflow.plans.sqltext import rround

    counts = ",\n  ".join(f"CAST(sum({s}) AS BIGINT) AS n_{s}" for s in STAGES)
    rates = [
        ("sum(approved)", "sum(placed)", "pct_approved"),
        ("sum(shipped)", "sum(approved)", "pct_shipped_of_approved"),
        ("sum(delivered)", "sum(shipped)", "pct_delivered_of_shipped"),
        ("sum(delivered * reviewed)", "sum(delivered)", "pct_reviewed_of_delivered"),
        ("sum(reviewed)", "sum(placed)", "pct_reviewed_of_placed"),
    ]
    pct = ",\n  ".join(f"{rround(n, d, 2, 100)} AS {a}" for n, d, a in rates)
    avg = ",\n  ".join(
        f"{rround(f'sum(us_{s})', f'count(us_{s}) * 86400000000', 2)} AS avg_days_to_{s}" for s in STAGES[1:]
    )
    return f"{counts},\n  {pct},\n  {avg}"


FUNNEL_CTES = _funnel_ctes()
FUNNEL_SUMMARY_COLUMNS_SQL = _summary_sql()


def with_funnel_sql(body: str) -> str:
    """Reference SQL: staged tables, revenue views and the funnel rows, then ``body``."""
    from bazaarflow.plans.revenue import REVENUE_CTES
    from bazaarflow.plans.staging import STAGING_SQL

    return STAGING_SQL + REVENUE_CTES + FUNNEL_CTES + body


def _stage_counts_sql(where: str = "") -> str:
    rows = " UNION ALL ".join(
        f"SELECT {i + 1} AS stage_order, '{label}' AS stage, {s} AS orders FROM t"
        for i, (s, label) in enumerate(zip(STAGES, STAGE_LABELS))
    )
    totals = ", ".join(f"CAST(coalesce(sum({s}), 0) AS BIGINT) AS {s}" for s in STAGES)
    return with_funnel_sql(
        f"SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, orders FROM "
        f"(WITH t AS (SELECT {totals} FROM funnel_rows {where}) {rows})"
    )


ORDER_FUNNEL_STAGES_SQL = with_funnel_sql(f"SELECT {', '.join(FUNNEL_COLUMNS)} FROM funnel_rows")
FUNNEL_SUMMARY_SQL = with_funnel_sql(f"SELECT {FUNNEL_SUMMARY_COLUMNS_SQL} FROM funnel_rows")
FUNNEL_SUMMARY_BY_CATEGORY_SQL = with_funnel_sql(
    f"SELECT category, {FUNNEL_SUMMARY_COLUMNS_SQL} FROM funnel_rows GROUP BY category"
)
FUNNEL_SUMMARY_BY_STATE_SQL = with_funnel_sql(
    f"SELECT customer_state, {FUNNEL_SUMMARY_COLUMNS_SQL} FROM funnel_rows GROUP BY customer_state"
)
FUNNEL_SUMMARY_BY_MONTH_SQL = with_funnel_sql(
    f"SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, {FUNNEL_SUMMARY_COLUMNS_SQL} "
    "FROM funnel_rows GROUP BY purchase_month"
)
FUNNEL_STAGE_COUNTS_SQL = _stage_counts_sql()
CATEGORY_FUNNEL_COUNTS_SQL = with_funnel_sql(
    "SELECT category, CAST(stage_order AS INTEGER) AS stage_order, stage, CAST(orders AS BIGINT) AS orders FROM ("
    + " UNION ALL ".join(
        f"SELECT category, {i + 1} AS stage_order, '{label}' AS stage, sum({s}) AS orders "
        "FROM funnel_rows WHERE category IS NOT NULL GROUP BY category"
        for i, (s, label) in enumerate(zip(STAGES, STAGE_LABELS))
    )
    + ")"
)
FUNNEL_BY_CATEGORY_SQL = with_funnel_sql(
    """SELECT category, count(*) AS n, avg(CAST(delivered AS DOUBLE)) AS pct_delivered,
  avg(CAST(reviewed AS DOUBLE)) AS pct_reviewed
FROM funnel_rows WHERE category IS NOT NULL GROUP BY category HAVING count(*) >= 100
ORDER BY pct_delivered ASC, category ASC LIMIT 10"""
)
FUNNEL_BY_STATE_SQL = with_funnel_sql(
    """SELECT customer_state, count(*) AS n, avg(CAST(delivered AS DOUBLE)) AS pct_delivered
FROM funnel_rows WHERE customer_state IS NOT NULL GROUP BY customer_state HAVING count(*) >= 100
ORDER BY pct_delivered ASC, customer_state ASC LIMIT 10"""
)
STAGE_CROSSTAB_SQL = with_funnel_sql(
    """SELECT delivered AS flag_a, reviewed AS flag_b, count(*) AS orders
FROM funnel_rows GROUP BY delivered, reviewed ORDER BY flag_a, flag_b"""
)
FUNNEL_BOTTLENECK_SQL = with_funnel_sql(
    "SELECT from_stage, to_stage, from_orders, to_orders, from_orders - to_orders AS count_drop FROM ("
    "WITH t AS (SELECT "
    + ", ".join(f"CAST(coalesce(sum({s}), 0) AS BIGINT) AS {s}" for s in STAGES)
    + " FROM funnel_rows) "
    + " UNION ALL ".join(
        f"SELECT {i} AS pos, '{STAGE_LABELS[i]}' AS from_stage, '{STAGE_LABELS[i + 1]}' AS to_stage, "
        f"{STAGES[i]} AS from_orders, {STAGES[i + 1]} AS to_orders FROM t"
        for i in range(4)
    )
    + ") ORDER BY count_drop DESC, pos ASC LIMIT 1"
)
FUNNEL_MEDIAN_LAGS_SQL = with_funnel_sql(
    "SELECT " + ", ".join(f"median({c}) AS median_{c}" for c in LAGS) + " FROM funnel_rows"
)
