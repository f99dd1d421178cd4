"""Service levels: hand-over to the carrier, answers to reviews, freight between states.

Each is a grouped aggregate over staged tables with map-side partial
aggregation, so a seller or score that holds a large share of the rows is
reduced to one partial row per task before the shuffle.  Durations are summed
as whole microseconds and each mean is rounded once, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.functions import micros_between, round_ratio
from bazaarflow.plans.cohorts import person_orders
from bazaarflow.plans.model import Staged
from bazaarflow.plans.revenue import is_delivered_status

DAY_MICROS = 86_400_000_000


def seller_shipping_lateness(t: Staged) -> DataFrame:
    """Per seller: order lines handed to the carrier, how many after the line's
    shipping limit, the late share (4 places) and the mean days late of the
    late lines (2 places).

    A line counts when both its shipping limit and its order's carrier
    hand-over time are known.  Staged orders hold one row per order id, so
    the join never multiplies lines.
    """
    orders = t.orders.filter(F.col("order_delivered_carrier_date").isNotNull()).select(
        "order_id", "order_delivered_carrier_date"
    )
    lines = (
        t.order_items.filter(F.col("shipping_limit_date").isNotNull())
        .select("order_id", "seller_id", "shipping_limit_date")
        .join(orders, "order_id")
        .select("seller_id", micros_between("shipping_limit_date", "order_delivered_carrier_date").alias("_late"))
    )
    is_late = F.col("_late") > 0
    agg = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("shipped_lines"),
        F.count(F.when(is_late, 1)).alias("late_lines"),
        F.sum(F.when(is_late, F.col("_late").cast("decimal(38,0)"))).alias("_late_micros"),
    )
    return agg.select(
        "seller_id",
        "shipped_lines",
        "late_lines",
        round_ratio(F.col("late_lines"), F.col("shipped_lines"), 4).alias("late_share"),
        round_ratio(F.col("_late_micros"), F.col("late_lines") * F.lit(DAY_MICROS), 2).alias("avg_days_late"),
    )


def review_response_days(t: Staged, within_days: int = 2) -> DataFrame:
    """Per review score of the staged reviews (one per order): reviews, answered
    reviews, mean days from creation to answer (2 places) and the share of
    answered reviews answered within ``within_days`` days (4 places).

    A review is answered when both its creation and answer times are known;
    an answer stamped before the creation counts with its negative delay.
    """
    delay = micros_between("review_creation_date", "review_answer_timestamp")
    reviews = t.order_reviews.select("review_score", delay.alias("_delay"))
    agg = reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("_delay").alias("answered"),
        F.sum(F.col("_delay").cast("decimal(38,0)")).alias("_delay_micros"),
        F.count(F.when(F.col("_delay") <= within_days * DAY_MICROS, 1)).alias("_in_time"),
    )
    return agg.select(
        "review_score",
        "reviews",
        "answered",
        round_ratio(F.col("_delay_micros"), F.col("answered") * F.lit(DAY_MICROS), 2).alias("avg_answer_days"),
        round_ratio(F.col("_in_time"), F.col("answered"), 4).alias("answered_in_time_share"),
    )


def state_pair_freight(t: Staged) -> DataFrame:
    """Per (seller state, buyer state) over lines of delivered orders: lines,
    distinct orders, mean freight per line (2 places) and mean delivery days
    per line (1 place), showing where shipping across states costs most.

    A busy pair (a large state shipping to itself) is reduced map-side; the
    distinct-order count shuffles on (pair, order id), so no single task
    receives a whole pair.  Seller and buyer lookups are joins Spark sizes
    itself, with adaptive skew splitting for a seller holding many lines.
    """
    orders = t.orders.filter(is_delivered_status()).select(
        "order_id",
        "customer_id",
        micros_between("order_purchase_timestamp", "order_delivered_customer_date").alias("_micros"),
    )
    lines = (
        t.order_items.select("order_id", "seller_id", "freight_value")
        .join(orders, "order_id")
        .join(t.customers.select("customer_id", "customer_state"), "customer_id")
        .join(t.sellers.select("seller_id", "seller_state"), "seller_id")
    )
    agg = lines.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("freight_value").alias("_freight_sum"),
        F.sum(F.col("_micros").cast("decimal(38,0)")).alias("_micros_sum"),
        F.count("_micros").alias("_micros_n"),
    )
    return agg.select(
        "seller_state",
        "customer_state",
        "lines",
        "orders",
        round_ratio(F.col("_freight_sum"), F.col("lines"), 2, decimals=2).alias("avg_freight"),
        round_ratio(F.col("_micros_sum"), F.col("_micros_n") * F.lit(DAY_MICROS), 1).alias("avg_delivery_days"),
    )


# Reference SQL (DuckDB) over the raw exports ----------------------------------


def seller_repeat_buyers(t: Staged) -> DataFrame:
    """Per seller: people who bought from it, those who did so in more than one order, and their share.

    Lines of valid orders with a customer count; several lines of one order
    are one purchase.
    """
    bought = t.order_items.filter(F.col("seller_id").isNotNull()).select("seller_id", "order_id").distinct()
    people = (
        bought.join(person_orders(t).select("order_id", "customer_unique_id"), "order_id")
        .groupBy("seller_id", "customer_unique_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return (
        people.groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("orders") > 1).alias("repeat_buyers"))
        .withColumn("repeat_buyer_share", F.col("repeat_buyers") / F.col("buyers"))
    )


def _seller_shipping_lateness_sql() -> str:
    from bazaarflow.plans.sqltext import micros, rround
    from bazaarflow.plans.staging import STAGING_SQL

    late = micros("i.shipping_limit_date", "o.order_delivered_carrier_date")
    return STAGING_SQL + f"""
SELECT seller_id, shipped_lines, late_lines,
  {rround('late_lines', 'shipped_lines', 4)} AS late_share,
  {rround('late_micros', f'late_lines * {DAY_MICROS}', 2)} AS avg_days_late
FROM (
  SELECT i.seller_id, count(*) AS shipped_lines,
    count(*) FILTER (WHERE {late} > 0) AS late_lines,
    sum({late}) FILTER (WHERE {late} > 0) AS late_micros
  FROM stg_order_items i JOIN stg_orders o ON o.order_id = i.order_id
  WHERE i.shipping_limit_date IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL
  GROUP BY i.seller_id
)
"""


def _review_response_days_sql(within_days: int = 2) -> str:
    from bazaarflow.plans.sqltext import micros, rround
    from bazaarflow.plans.staging import STAGING_SQL

    delay = micros("review_creation_date", "review_answer_timestamp")
    return STAGING_SQL + f"""
SELECT review_score, reviews, answered,
  {rround('delay_micros', f'answered * {DAY_MICROS}', 2)} AS avg_answer_days,
  {rround('in_time', 'answered', 4)} AS answered_in_time_share
FROM (
  SELECT review_score, count(*) AS reviews, count({delay}) AS answered, sum({delay}) AS delay_micros,
    count(*) FILTER (WHERE {delay} <= {within_days * DAY_MICROS}) AS in_time
  FROM stg_order_reviews
  GROUP BY review_score
)
"""


def _state_pair_freight_sql() -> str:
    from bazaarflow.plans.sqltext import micros, rround
    from bazaarflow.plans.staging import STAGING_SQL

    delivery = micros("o.order_purchase_timestamp", "o.order_delivered_customer_date")
    return STAGING_SQL + f"""
SELECT seller_state, customer_state, lines, orders,
  {rround('freight_sum', 'lines', 2, 1, 2)} AS avg_freight,
  {rround('micros_sum', f'micros_n * {DAY_MICROS}', 1)} AS avg_delivery_days
FROM (
  SELECT s.seller_state, c.customer_state, count(*) AS lines, count(DISTINCT i.order_id) AS orders,
    sum(i.freight_value) AS freight_sum, sum({delivery}) AS micros_sum, count({delivery}) AS micros_n
  FROM stg_order_items i JOIN stg_orders o ON o.order_id = i.order_id
  JOIN stg_customers c ON c.customer_id = o.customer_id
  JOIN stg_sellers s ON s.seller_id = i.seller_id
  WHERE o.order_status = 'delivered'
  GROUP BY s.seller_state, c.customer_state
)
"""


SELLER_SHIPPING_LATENESS_SQL = _seller_shipping_lateness_sql()
REVIEW_RESPONSE_DAYS_SQL = _review_response_days_sql()
STATE_PAIR_FREIGHT_SQL = _state_pair_freight_sql()


def _seller_repeat_buyers_sql() -> str:
    from bazaarflow.plans.staging import STAGING_SQL

    return STAGING_SQL + """
SELECT seller_id, count(*) AS buyers, count(*) FILTER (n > 1) AS repeat_buyers,
  count(*) FILTER (n > 1) / count(*) AS repeat_buyer_share
FROM (
  SELECT i.seller_id, c.customer_unique_id, count(DISTINCT i.order_id) AS n
  FROM stg_order_items i JOIN stg_orders o USING (order_id) JOIN stg_customers c USING (customer_id)
  WHERE i.seller_id IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable')
  GROUP BY ALL)
GROUP BY seller_id"""


SELLER_REPEAT_BUYERS_SQL = _seller_repeat_buyers_sql()
