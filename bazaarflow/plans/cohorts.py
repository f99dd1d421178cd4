"""Customer cohorts: each person's first valid order and repeat purchasing.

A person is ``customer_unique_id``; ``customer_id`` is minted per order.  A
person's orders are the staged valid orders whose customer exists.  A repeat
purchaser has more than one such order, with no time limit, so recent cohorts
have had less time to repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.functions import month_label, round_ratio, whole_days_between
from bazaarflow.operators import quantile_buckets
from bazaarflow.plans.funnel import dearest_line_category
from bazaarflow.plans.model import Staged
from bazaarflow.plans.revenue import is_valid_status
from bazaarflow.sources.warehouse import materialize


def person_orders(t: Staged) -> DataFrame:
    """Valid orders with their person and the state of their customer row."""
    return t.known_orders.filter(is_valid_status()).select(
        "customer_id", "order_id", "order_purchase_timestamp", "customer_unique_id", "customer_state"
    )


def _people(t: Staged, v1: DataFrame) -> DataFrame:
    """Each person's first order as in ``customer_first_order``, and ``n_orders``.

    One aggregate over the joined orders and customers finds both, reduced
    per person before the shuffle; line values are pre-aggregated to one row
    per order before joining.  Staged orders are unique by id and each has one
    customer row, so counting rows counts distinct orders.
    """
    time = F.col("order_purchase_timestamp")
    first = F.min_by(
        F.struct("order_id", "order_purchase_timestamp", "customer_state"),
        F.struct(time.isNotNull(), time, "order_id"),
    )
    per_person = person_orders(t).groupBy("customer_unique_id")
    first = per_person.agg(first.alias("_first"), F.count(F.lit(1)).alias("n_orders")).select(
        "customer_unique_id", "_first.*", "n_orders"
    )
    values = t.order_items.groupBy("order_id").agg(F.sum("price").alias("first_order_value"))
    return (
        first.join(values, "order_id", "left")
        .join(dearest_line_category(v1), "order_id", "left")
        .select(
            "customer_unique_id",
            F.col("order_id").alias("first_order_id"),
            month_label("order_purchase_timestamp").alias("cohort_month"),
            F.col("customer_state").alias("first_order_state"),
            "first_order_value",
            F.col("category").alias("first_order_category"),
            "n_orders",
        )
    )


def customer_first_order(t: Staged, v1: DataFrame) -> DataFrame:
    """Each person's earliest valid order (a NULL time counts earliest, ties to
    the smaller order id), with its month, state, value (sum of its staged
    line prices) and the category of its dearest line in the revenue view."""
    return _people(t, v1).drop("n_orders")


def customer_cohort(t: Staged, v1: DataFrame) -> DataFrame:
    """One row per known person: first-order facts, valid order count and repeat flag."""
    return _people(t, v1).filter(F.col("customer_unique_id").isNotNull()).select(
        "customer_unique_id",
        "cohort_month",
        "first_order_state",
        "first_order_value",
        "first_order_category",
        "n_orders",
        F.when(F.col("n_orders") > 1, 1).otherwise(0).cast("int").alias("is_repeat_purchaser"),
    )


def cohort_repeat_rate(v10: DataFrame) -> DataFrame:
    """Per first-purchase month: cohort size, repeat purchasers and rate (0-100, 2 places)."""
    return (
        v10.groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).alias("cohort_size"),
            F.sum("is_repeat_purchaser").cast("long").alias("repeat_purchasers"),
        )
        .withColumn(
            "repeat_rate_pct", round_ratio(F.col("repeat_purchasers"), F.col("cohort_size"), 2, scale=100)
        )
        .orderBy(F.col("cohort_month").asc_nulls_first())
    )


def overall_repeat_rate(v10: DataFrame) -> DataFrame:
    """One row: people, repeat purchasers and the repeat rate (0-100, 2 places)."""
    return v10.agg(
        F.count(F.lit(1)).alias("people"),
        F.coalesce(F.sum("is_repeat_purchaser"), F.lit(0)).cast("long").alias("repeat_purchasers"),
    ).withColumn(
        "repeat_rate_pct", round_ratio(F.col("repeat_purchasers"), F.col("people"), 2, scale=100)
    )


def repeat_rate_by_category(v10: DataFrame, k: int = 15) -> DataFrame:
    """Repeat rate (0-1) of the ``k`` most common first-order categories."""
    per = v10.filter(F.col("first_order_category").isNotNull()).groupBy("first_order_category").agg(
        F.count(F.lit(1)).alias("people"),
        F.avg(F.col("is_repeat_purchaser").cast("double")).alias("repeat_rate"),
    )
    top = per.orderBy(F.col("people").desc(), F.col("first_order_category").asc()).limit(k)
    return top.orderBy(F.col("repeat_rate").desc(), F.col("first_order_category").asc())


def first_order_value_buckets(v10: DataFrame, q: int = 5, approx: bool = False) -> DataFrame:
    """Equal-frequency buckets of first-order value (right-closed, merged edges).

    The bucket edges and the assignment both read the people, so the
    per-person rows are stored once rather than re-derived twice.
    """
    people = materialize(v10.select("customer_unique_id", "first_order_value"))
    return quantile_buckets(people, "first_order_value", q, approx).select(
        "customer_unique_id", "first_order_value", "value_bucket", "bucket_low", "bucket_high"
    )


def repeat_rate_by_value(v10: DataFrame, q: int = 5, approx: bool = False) -> DataFrame:
    """Repeat rate (0-1) per first-order value bucket (the buckets of
    :func:`first_order_value_buckets`).

    Each person's repeat flag rides along through the bucketing, so no join
    back to the people is needed.
    """
    people = materialize(v10.select("customer_unique_id", "first_order_value", "is_repeat_purchaser"))
    return (
        quantile_buckets(people, "first_order_value", q, approx)
        .groupBy("value_bucket", "bucket_low", "bucket_high")
        .agg(
            F.count(F.lit(1)).alias("people"),
            F.avg(F.col("is_repeat_purchaser").cast("double")).alias("repeat_rate"),
        )
        .orderBy("value_bucket")
    )


def cohort_retention_matrix(t: Staged, v9: DataFrame, cohorts: Sequence[str] | None = None) -> DataFrame:
    """Share of each cohort active (with a valid order) n calendar months after its first month.

    Activity is deduplicated to one row per (person, month offset) in a
    partial aggregate before counting, so heavy buyers add no skew.
    """
    people = v9.filter(F.col("cohort_month").isNotNull()).select("customer_unique_id", "cohort_month")
    sizes = people.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    cohort_start = F.to_date(F.concat(F.col("cohort_month"), F.lit("-01")))
    offset = F.months_between(
        F.trunc(F.to_date("order_purchase_timestamp"), "month"), cohort_start
    ).cast("int")
    activity = (
        person_orders(t)
        .filter(F.col("order_purchase_timestamp").isNotNull())
        .join(people, "customer_unique_id")
        .select("cohort_month", "customer_unique_id", offset.alias("month_offset"))
        .distinct()
    )
    active = activity.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_people"))
    out = active.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_people",
        round_ratio(F.col("active_people"), F.col("cohort_size"), 2, scale=100).alias("retention_pct"),
    )
    if cohorts is not None:
        out = out.filter(F.col("cohort_month").isin(*cohorts))
    return out.orderBy("cohort_month", "month_offset")


def second_order_curve(t: Staged) -> DataFrame:
    """Share of people who have bought again within so many days of their first order (Kaplan-Meier).

    Recent buyers have had less time, so each person counts only among those
    ``at_risk`` on the days since their first order that have passed.  One row
    per number of days at which someone bought again.  People whose first
    order has no purchase time are left out.  Only the two earliest orders of a
    person are kept, and people are counted per day before the share is
    multiplied up: the last windows see one row per calendar day, however many
    people there are.
    """
    time = F.col("order_purchase_timestamp")
    orders = person_orders(t).select("customer_unique_id", "order_id", "order_purchase_timestamp")
    place = F.row_number().over(Window.partitionBy("customer_unique_id").orderBy(time.asc_nulls_first(), "order_id"))
    people = (
        orders.withColumn("place", place)
        .filter(F.col("place") <= 2)
        .groupBy("customer_unique_id")
        .agg(F.max(F.when(F.col("place") == 1, time)).alias("first"), F.max(F.when(F.col("place") == 2, time)).alias("second"))
        .filter(F.col("first").isNotNull())
    )
    end = orders.agg(F.max(time).alias("end"))
    per_day = (
        people.crossJoin(F.broadcast(end))
        .groupBy(whole_days_between("first", F.coalesce("second", "end")).alias("days"))
        .agg(F.count(F.lit(1)).alias("people"), F.count("second").alias("bought_again"))
    )
    later = Window.orderBy(F.col("days").desc())
    upto = Window.orderBy("days")
    return (
        per_day.withColumn("at_risk", F.sum("people").over(later))
        .filter(F.col("bought_again") > 0)
        .select(
            "days",
            "at_risk",
            "bought_again",
            (1 - F.product(1 - F.col("bought_again") / F.col("at_risk")).over(upto)).alias("repurchased_share"),
        )
    )


def monthly_buyers(t: Staged, approx: bool = True, rsd: float = 0.01) -> DataFrame:
    """Per purchase month: exact valid orders and the number of distinct buyers.

    ``approx`` estimates buyers with HyperLogLog++ sketches (relative standard
    error ``rsd``), merged without shuffling people; the estimate is capped
    at the order count, which bounds it from above.
    """
    rows = person_orders(t).withColumn("purchase_month", month_label("order_purchase_timestamp"))
    buyers = (
        F.approx_count_distinct("customer_unique_id", rsd)
        if approx
        else F.count_distinct("customer_unique_id")
    )
    return rows.groupBy("purchase_month").agg(
        F.count(F.lit(1)).alias("orders"), buyers.alias("_buyers")
    ).select("purchase_month", "orders", F.least(F.col("_buyers"), F.col("orders")).cast("long").alias("buyers"))


# Reference SQL (DuckDB) over the raw exports ----------------------------------


def _cohort_ctes() -> str:
    from bazaarflow.plans.sqltext import rround

    return f""",
person_orders AS (
  SELECT o.order_id, o.order_purchase_timestamp, c.customer_unique_id, c.customer_state
  FROM stg_orders o JOIN stg_customers c ON c.customer_id = o.customer_id
  WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable')
),
first_orders AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_unique_id
      ORDER BY order_purchase_timestamp ASC NULLS FIRST, order_id ASC) AS _k FROM person_orders)
  WHERE _k = 1
),
order_values AS (
  SELECT order_id, CAST(sum(price) AS DECIMAL(28,2)) AS first_order_value FROM stg_order_items GROUP BY order_id
),
v_customer_first_order AS (
  SELECT f.customer_unique_id, f.order_id AS first_order_id,
    strftime(f.order_purchase_timestamp, '%Y-%m') AS cohort_month, f.customer_state AS first_order_state,
    v.first_order_value, d.category AS first_order_category
  FROM first_orders f LEFT JOIN order_values v ON v.order_id = f.order_id
  LEFT JOIN dearest_line d ON d.order_id = f.order_id
),
v_customer_cohort AS (
  SELECT f.customer_unique_id, f.cohort_month, f.first_order_state, f.first_order_value, f.first_order_category,
    n.n_orders, CAST(CASE WHEN n.n_orders > 1 THEN 1 ELSE 0 END AS INTEGER) AS is_repeat_purchaser
  FROM v_customer_first_order f
  JOIN (SELECT customer_unique_id, count(DISTINCT order_id) AS n_orders FROM person_orders GROUP BY 1) n
    ON n.customer_unique_id = f.customer_unique_id
),
v_cohort_repeat_rate AS (
  SELECT cohort_month, count(*) AS cohort_size, CAST(sum(is_repeat_purchaser) AS BIGINT) AS repeat_purchasers,
    {rround('sum(is_repeat_purchaser)', 'count(*)', 2, 100)} AS repeat_rate_pct
  FROM v_customer_cohort GROUP BY cohort_month
),
value_edges AS (
  SELECT list_sort(list_distinct(quantile_cont(CAST(first_order_value AS DOUBLE), [0, 0.2, 0.4, 0.6, 0.8, 1])))
    AS edges FROM v_customer_cohort WHERE first_order_value IS NOT NULL
),
value_buckets AS (
  SELECT customer_unique_id, first_order_value, CAST(b AS INTEGER) AS value_bucket,
    edges[b] AS bucket_low, CASE WHEN len(edges) = 1 THEN edges[1] ELSE edges[b + 1] END AS bucket_high
  FROM (SELECT c.customer_unique_id, c.first_order_value, e.edges,
      greatest(1, len(list_filter(e.edges, lambda x: x < CAST(c.first_order_value AS DOUBLE)))) AS b
    FROM v_customer_cohort c CROSS JOIN value_edges e WHERE c.first_order_value IS NOT NULL)
)
"""


COHORT_CTES = _cohort_ctes()


def with_cohort_sql(body: str) -> str:
    """Reference SQL: staged tables, revenue and funnel rows, cohort views, then ``body``."""
    from bazaarflow.plans.funnel import FUNNEL_CTES
    from bazaarflow.plans.revenue import REVENUE_CTES
    from bazaarflow.plans.staging import STAGING_SQL

    return STAGING_SQL + REVENUE_CTES + FUNNEL_CTES + COHORT_CTES + body


def _overall_sql() -> str:
    from bazaarflow.plans.sqltext import rround

    return with_cohort_sql(
        f"""SELECT count(*) AS people, CAST(coalesce(sum(is_repeat_purchaser), 0) AS BIGINT) AS repeat_purchasers,
  {rround('coalesce(sum(is_repeat_purchaser), 0)', 'count(*)', 2, 100)} AS repeat_rate_pct
FROM v_customer_cohort"""
    )


def _retention_sql() -> str:
    from bazaarflow.plans.sqltext import rround

    return with_cohort_sql(
        f"""SELECT a.cohort_month, CAST(a.month_offset AS INTEGER) AS month_offset, s.cohort_size,
  a.active_people, {rround('a.active_people', 's.cohort_size', 2, 100)} AS retention_pct
FROM (SELECT cohort_month, month_offset, count(DISTINCT customer_unique_id) AS active_people FROM (
    SELECT f.cohort_month, p.customer_unique_id,
      (year(p.order_purchase_timestamp) * 12 + month(p.order_purchase_timestamp))
      - (CAST(substr(f.cohort_month, 1, 4) AS INTEGER) * 12 + CAST(substr(f.cohort_month, 6, 2) AS INTEGER))
        AS month_offset
    FROM person_orders p JOIN v_customer_first_order f ON f.customer_unique_id = p.customer_unique_id
    WHERE f.cohort_month IS NOT NULL AND p.order_purchase_timestamp IS NOT NULL)
  GROUP BY cohort_month, month_offset) a
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM v_customer_first_order
  WHERE cohort_month IS NOT NULL GROUP BY cohort_month) s ON s.cohort_month = a.cohort_month
ORDER BY a.cohort_month, month_offset"""
    )


CUSTOMER_FIRST_ORDER_SQL = with_cohort_sql("SELECT * FROM v_customer_first_order")
CUSTOMER_COHORT_SQL = with_cohort_sql("SELECT * FROM v_customer_cohort")
COHORT_REPEAT_RATE_SQL = with_cohort_sql("SELECT * FROM v_cohort_repeat_rate ORDER BY cohort_month NULLS FIRST")
OVERALL_REPEAT_RATE_SQL = _overall_sql()
REPEAT_RATE_BY_CATEGORY_SQL = with_cohort_sql(
    """SELECT * FROM (SELECT first_order_category, count(*) AS people,
    avg(CAST(is_repeat_purchaser AS DOUBLE)) AS repeat_rate
  FROM v_customer_cohort WHERE first_order_category IS NOT NULL GROUP BY first_order_category
  ORDER BY people DESC, first_order_category ASC LIMIT 15)
ORDER BY repeat_rate DESC, first_order_category ASC"""
)
FIRST_ORDER_VALUE_BUCKETS_SQL = with_cohort_sql("SELECT * FROM value_buckets")
REPEAT_RATE_BY_VALUE_SQL = with_cohort_sql(
    """SELECT b.value_bucket, b.bucket_low, b.bucket_high, count(*) AS people,
  avg(CAST(c.is_repeat_purchaser AS DOUBLE)) AS repeat_rate
FROM value_buckets b JOIN v_customer_cohort c ON c.customer_unique_id = b.customer_unique_id
GROUP BY b.value_bucket, b.bucket_low, b.bucket_high ORDER BY b.value_bucket"""
)
COHORT_RETENTION_MATRIX_SQL = _retention_sql()
SECOND_ORDER_CURVE_SQL = with_cohort_sql(
    """, timed AS (
  SELECT customer_unique_id, order_purchase_timestamp AS bought,
    row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp NULLS FIRST, order_id) AS k
  FROM person_orders
),
spans AS (
  SELECT b.bought IS NOT NULL AS again,
    date_diff('microsecond', a.bought, coalesce(b.bought, (SELECT max(bought) FROM timed))) // 86400000000 AS days
  FROM timed a LEFT JOIN timed b ON b.k = 2 AND b.customer_unique_id = a.customer_unique_id
  WHERE a.k = 1 AND a.bought IS NOT NULL
),
steps AS (
  SELECT d.days, (SELECT count(*) FROM spans s WHERE s.days >= d.days) AS at_risk, d.bought_again
  FROM (SELECT days, count(*) AS bought_again FROM spans WHERE again GROUP BY days) d
)
SELECT CAST(days AS INTEGER) AS days, at_risk, bought_again,
  1 - product(1 - bought_again / at_risk) OVER (ORDER BY days) AS repurchased_share FROM steps"""
)
