"""How buyers pay: payment methods per purchase month, and payments against order lines.

Payments are the staged payment rows (repeated raw rows dropped, unusable
amounts dropped) of valid orders, placed in the month the order was bought.
An order paid with several methods counts once under each of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.functions import month_label, round_ratio
from bazaarflow.operators import dedup_rows
from bazaarflow.plans.model import Staged
from bazaarflow.plans.revenue import is_valid_status


def payment_method_mix(t: Staged) -> DataFrame:
    """Per (purchase month, payment type): orders, payment rows, paid value,
    mean instalments (2 places) and the type's share of the month's paid
    value (4 places).

    One grouped aggregate with partial aggregation; staged orders hold one row
    per order id, so the join never multiplies payments.  A payment type that
    dominates a month (typically credit cards) costs no more than any other:
    the map side reduces it to one partial row per task.  The share divides by
    a window over the aggregate, which has one row per month and type.
    """
    orders = t.orders.filter(is_valid_status()).select(
        "order_id", month_label("order_purchase_timestamp").alias("order_month")
    )
    agg = (
        t.order_payments.select("order_id", "payment_type", "payment_installments", "payment_value")
        .join(orders, "order_id")
        .groupBy("order_month", "payment_type")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("payments"),
            F.sum("payment_value").cast("decimal(28,2)").alias("paid_value"),
            F.sum(F.col("payment_installments").cast("long")).alias("_installments"),
            F.count("payment_installments").alias("_installment_rows"),
        )
    )
    month_total = F.sum("paid_value").over(Window.partitionBy("order_month"))
    return agg.select(
        "order_month",
        "payment_type",
        "orders",
        "payments",
        "paid_value",
        round_ratio(F.col("_installments"), F.col("_installment_rows"), 2).alias("avg_installments"),
        round_ratio(F.col("paid_value"), month_total, 4, decimals=2).alias("value_share"),
    )


def _dropped(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Per order: distinct raw rows that staging dropped, one row each for ``order_id`` and their number."""
    rows = [dedup_rows(raw).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))]
    rows.append(staged.groupBy("order_id").agg((-F.count(F.lit(1))).alias("n")))
    return rows[0].unionByName(rows[1])


def payment_reconciliation(raw_items: DataFrame, raw_payments: DataFrame, t: Staged) -> DataFrame:
    """Per order id found anywhere: what its lines cost, what was paid, and how the two compare.

    ``status`` is 'settled', 'overpaid', 'underpaid', 'unpaid' (no payment),
    'no_lines' or 'empty' (neither).  ``dropped_rows`` counts the order's
    distinct raw lines and payments whose money staging couldn't read; they may
    explain a difference.  Each source is reduced per order before all meet in
    one grouping, so no join can multiply rows.
    """
    none = F.lit(None)

    def source(df: DataFrame, known: Column = none, billed: Column = none, paid: Column = none, dropped: Column = none) -> DataFrame:
        return df.select(
            "order_id",
            known.cast("boolean").alias("known_order"),
            billed.cast("decimal(28,2)").alias("billed"),
            paid.cast("decimal(28,2)").alias("paid"),
            dropped.cast("long").alias("dropped_rows"),
        )

    lines = t.order_items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("sum"))
    payments = t.order_payments.groupBy("order_id").agg(F.sum("payment_value").alias("sum"))
    sources = (
        source(t.orders, known=F.lit(True)),
        source(lines, billed=F.col("sum")),
        source(payments, paid=F.col("sum")),
        source(_dropped(raw_items, t.order_items), dropped=F.col("n")),
        source(_dropped(raw_payments, t.order_payments), dropped=F.col("n")),
    )
    billed, paid = F.col("billed"), F.col("paid")
    status = (
        F.when(billed.isNull() & paid.isNull(), "empty")
        .when(paid.isNull(), "unpaid")
        .when(billed.isNull(), "no_lines")
        .when(paid == billed, "settled")
        .when(paid > billed, "overpaid")
        .otherwise("underpaid")
    )
    return (
        reduce(DataFrame.unionByName, sources)
        .groupBy("order_id")
        .agg(
            F.coalesce(F.max("known_order"), F.lit(False)).alias("known_order"),
            F.max("billed").alias("billed"),
            F.max("paid").alias("paid"),
            F.coalesce(F.sum("dropped_rows"), F.lit(0)).cast("long").alias("dropped_rows"),
        )
        .select(
            "order_id",
            "known_order",
            "billed",
            "paid",
            (paid - billed).cast("decimal(28,2)").alias("difference"),
            status.alias("status"),
            "dropped_rows",
        )
    )


# Reference SQL (DuckDB) over the raw exports ----------------------------------


def _payment_method_mix_sql() -> str:
    from bazaarflow.plans.sqltext import rround
    from bazaarflow.plans.staging import STAGING_SQL

    return STAGING_SQL + f"""
SELECT order_month, payment_type, orders, payments, paid_value,
  {rround('installments', 'installment_rows', 2)} AS avg_installments,
  {rround('paid_value', 'sum(paid_value) OVER (PARTITION BY order_month)', 4, 1, 2)} AS value_share
FROM (
  SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month, p.payment_type,
    count(DISTINCT p.order_id) AS orders, count(*) AS payments,
    CAST(sum(p.payment_value) AS DECIMAL(28,2)) AS paid_value,
    sum(p.payment_installments) AS installments, count(p.payment_installments) AS installment_rows
  FROM stg_order_payments p JOIN stg_orders o ON o.order_id = p.order_id
  WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable')
  GROUP BY 1, 2
)
"""


PAYMENT_METHOD_MIX_SQL = _payment_method_mix_sql()


def _payment_reconciliation_sql() -> str:
    from bazaarflow.plans.sqltext import money
    from bazaarflow.plans.staging import STAGING_SQL

    return STAGING_SQL + f""",
lines AS (SELECT order_id, sum(price + freight_value) AS billed FROM stg_order_items GROUP BY order_id),
payments AS (SELECT order_id, sum(payment_value) AS paid FROM stg_order_payments GROUP BY order_id),
dropped AS (SELECT order_id, count(*) AS dropped_rows FROM (
    SELECT order_id FROM (SELECT DISTINCT * FROM order_items)
    WHERE {money('price')} IS NULL OR {money('freight_value')} IS NULL
    UNION ALL SELECT order_id FROM (SELECT DISTINCT * FROM order_payments) WHERE {money('payment_value')} IS NULL)
  GROUP BY order_id),
ids AS (SELECT order_id FROM stg_orders UNION SELECT order_id FROM order_items UNION SELECT order_id FROM order_payments)
SELECT i.order_id, i.order_id IN (SELECT order_id FROM stg_orders) AS known_order,
  CAST(l.billed AS DECIMAL(28,2)) AS billed, CAST(p.paid AS DECIMAL(28,2)) AS paid,
  CAST(p.paid - l.billed AS DECIMAL(28,2)) AS difference,
  CASE WHEN l.billed IS NULL AND p.paid IS NULL THEN 'empty' WHEN p.paid IS NULL THEN 'unpaid'
    WHEN l.billed IS NULL THEN 'no_lines' WHEN p.paid = l.billed THEN 'settled'
    WHEN p.paid > l.billed THEN 'overpaid' ELSE 'underpaid' END AS status,
  coalesce(d.dropped_rows, 0) AS dropped_rows
FROM ids i LEFT JOIN lines l USING (order_id) LEFT JOIN payments p USING (order_id) LEFT JOIN dropped d USING (order_id)"""


PAYMENT_RECONCILIATION_SQL = _payment_reconciliation_sql()
