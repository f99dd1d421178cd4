"""Cleaners that turn raw exports into typed staging tables.

Each takes raw DataFrames (text, as exported, with their file position) and
returns one lazy plan.  Parsing happens before deduplication where the rule
allows it, so the shuffle carries compact typed columns instead of text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.functions import normalize_text, parse_money, parse_timestamp, strip_whitespace
from bazaarflow.operators import (
    ROW_ORDER_COLUMNS,
    collapse_by_key,
    data_columns,
    dedup_rows,
    file_order,
    first_per_key,
    latest_per_key,
    lookup_with_default,
    with_row_order,
)
from bazaarflow.sources.exports import RAW_SCHEMAS

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def _extras(df: DataFrame, table: str) -> list[str]:
    """Columns beyond the declared ones, which pass through staging unchanged."""
    declared = set(RAW_SCHEMAS[table].fieldNames())
    return [c for c in data_columns(df) if c not in declared]


def stage_orders(raw: DataFrame) -> DataFrame:
    """One row per order id, the first in file order; five timestamps parsed.

    Status passes through untouched (not trimmed or lowercased).
    """
    df = with_row_order(raw)
    typed = df.select(
        "order_id",
        "customer_id",
        "order_status",
        *[parse_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS],
        *_extras(df, "shop_orders"),
        *ROW_ORDER_COLUMNS,
    )
    return first_per_key(typed, ["order_id"], file_order()).select(*_staged(typed))


def stage_order_items(raw: DataFrame) -> DataFrame:
    """Drop repeated raw rows, parse the shipping limit and money, drop unusable money."""
    df = with_row_order(raw)
    extras = _extras(df, "order_items")
    return (
        dedup_rows(df)
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
            parse_money("price").alias("price"),
            parse_money("freight_value").alias("freight_value"),
            *extras,
        )
        .filter(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    )


def _stage_place(raw: DataFrame, table: str, key: str, prefix: str) -> DataFrame:
    df = with_row_order(raw)
    typed = df.select(
        key,
        *([f"{prefix}_unique_id"] if table == "customers" else []),
        f"{prefix}_zip_code_prefix",
        normalize_text(f"{prefix}_city").alias(f"{prefix}_city"),
        normalize_text(f"{prefix}_state").alias(f"{prefix}_state"),
        *_extras(df, table),
        *ROW_ORDER_COLUMNS,
    )
    return first_per_key(typed, [key], file_order()).select(*_staged(typed))


def stage_customers(raw: DataFrame) -> DataFrame:
    """One row per customer id (first in file order); city and state normalised."""
    return _stage_place(raw, "customers", "customer_id", "customer")


def stage_sellers(raw: DataFrame) -> DataFrame:
    """One row per seller id (first in file order); city and state normalised."""
    return _stage_place(raw, "sellers", "seller_id", "seller")


def stage_products(raw: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per product id with its category trimmed and translated to English.

    The translation is looked up by exact equality with its stored (untrimmed)
    key; a key listed twice uses its first row.  A NULL category becomes
    'unknown' in both columns; an untranslated one keeps its name and gets
    English 'unknown'.  The dictionary is small, so Spark's size check
    normally broadcasts it.
    """
    df = with_row_order(raw)
    measures = [
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ]
    typed = df.select(
        "product_id",
        strip_whitespace("product_category_name").alias("_category"),
        *measures,
        *_extras(df, "products"),
        *ROW_ORDER_COLUMNS,
    )
    first = first_per_key(typed, ["product_id"], file_order())
    translated = lookup_with_default(
        first,
        translation,
        left_key="_category",
        lookup_key="product_category_name",
        value="product_category_name_english",
        out="product_category_name_english",
    )
    return translated.select(
        "product_id",
        F.coalesce(F.col("_category"), F.lit("unknown")).alias("product_category_name"),
        *measures,
        "product_category_name_english",
        *_extras(df, "products"),
    )


def stage_order_payments(raw: DataFrame) -> DataFrame:
    """Drop repeated raw rows, parse the paid amount, drop unusable amounts."""
    df = with_row_order(raw)
    return (
        dedup_rows(df)
        .select(
            "order_id",
            "payment_sequential",
            "payment_type",
            "payment_installments",
            parse_money("payment_value").alias("payment_value"),
            *_extras(df, "order_payments"),
        )
        .filter(F.col("payment_value").isNotNull())
    )


def stage_order_reviews(raw: DataFrame) -> DataFrame:
    """Parse two timestamps and keep one review per order, the most recently answered.

    A NULL answer time ranks above every date; remaining ties go to the
    greatest review id.  Comment text passes through byte for byte.
    """
    df = with_row_order(raw)
    typed = df.select(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        parse_timestamp("review_creation_date").alias("review_creation_date"),
        parse_timestamp("review_answer_timestamp").alias("review_answer_timestamp"),
        *_extras(df, "order_reviews"),
    )
    return latest_per_key(typed, ["order_id"], "review_answer_timestamp", "review_id")


def stage_geolocation(raw: DataFrame) -> DataFrame:
    """One row per raw zip prefix: mean coordinates and the first city and state.

    Prefixes are compared as raw text; rows with a NULL prefix are dropped;
    repeated rows all count toward the means.
    """
    return collapse_by_key(
        raw,
        "geolocation_zip_code_prefix",
        mean_cols=["geolocation_lat", "geolocation_lng"],
        first_cols=["geolocation_city", "geolocation_state"],
    )


def _staged(df: DataFrame) -> list[str]:
    return data_columns(df)


# Reference SQL (DuckDB) for the staged tables, as common table expressions
# over the raw exports.  Query modules prefix their own SQL with it.
def _staging_sql() -> str:
    from bazaarflow.plans.sqltext import first_in_file, money, strip, ts

    order_ts = ",\n    ".join(f"{ts(c)} AS {c}" for c in ORDER_TIMESTAMPS)
    return f"""WITH
stg_orders AS (
  SELECT order_id, customer_id, order_status,
    {order_ts}
  FROM {first_in_file('shop_orders', 'order_id', 'o')}
),
stg_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id,
    {ts('shipping_limit_date')} AS shipping_limit_date,
    {money('price')} AS price, {money('freight_value')} AS freight_value
  FROM (SELECT DISTINCT * FROM order_items)
  WHERE {money('price')} IS NOT NULL AND {money('freight_value')} IS NOT NULL
),
stg_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
    lower({strip('customer_city')}) AS customer_city, lower({strip('customer_state')}) AS customer_state
  FROM {first_in_file('customers', 'customer_id', 'c')}
),
stg_sellers AS (
  SELECT seller_id, seller_zip_code_prefix,
    lower({strip('seller_city')}) AS seller_city, lower({strip('seller_state')}) AS seller_state
  FROM {first_in_file('sellers', 'seller_id', 's')}
),
translation AS (
  SELECT product_category_name AS k, product_category_name_english AS v
  FROM {first_in_file('(SELECT * FROM category_translation WHERE product_category_name IS NOT NULL)', 'product_category_name', 't')}
),
stg_products AS (
  SELECT product_id, coalesce({strip('p.product_category_name')}, 'unknown') AS product_category_name,
    product_name_length, product_description_length, product_photos_qty, product_weight_g,
    product_length_cm, product_height_cm, product_width_cm,
    coalesce(tr.v, 'unknown') AS product_category_name_english
  FROM {first_in_file('products', 'product_id', 'p')}
  LEFT JOIN translation tr ON tr.k = {strip('p.product_category_name')}
),
stg_order_payments AS (
  SELECT order_id, payment_sequential, payment_type, payment_installments,
    {money('payment_value')} AS payment_value
  FROM (SELECT DISTINCT * FROM order_payments)
  WHERE {money('payment_value')} IS NOT NULL
),
stg_order_reviews AS (
  SELECT * EXCLUDE (_k) FROM (
    SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
      {ts('review_creation_date')} AS review_creation_date,
      {ts('review_answer_timestamp')} AS review_answer_timestamp,
      row_number() OVER (PARTITION BY order_id
        ORDER BY {ts('review_answer_timestamp')} DESC NULLS FIRST, review_id DESC) AS _k
    FROM order_reviews) WHERE _k = 1
),
stg_geolocation AS (
  SELECT geolocation_zip_code_prefix,
    avg(geolocation_lat) AS geolocation_lat, avg(geolocation_lng) AS geolocation_lng,
    arg_min(geolocation_city, _rn) FILTER (WHERE geolocation_city IS NOT NULL) AS geolocation_city,
    arg_min(geolocation_state, _rn) FILTER (WHERE geolocation_state IS NOT NULL) AS geolocation_state
  FROM (SELECT *, row_number() OVER () AS _rn FROM geolocation)
  WHERE geolocation_zip_code_prefix IS NOT NULL
  GROUP BY geolocation_zip_code_prefix
)
"""


STAGING_SQL = _staging_sql()

STAGE_ORDERS_SQL = STAGING_SQL + "SELECT * FROM stg_orders"
STAGE_ORDER_ITEMS_SQL = STAGING_SQL + "SELECT * FROM stg_order_items"
STAGE_CUSTOMERS_SQL = STAGING_SQL + "SELECT * FROM stg_customers"
STAGE_SELLERS_SQL = STAGING_SQL + "SELECT * FROM stg_sellers"
STAGE_PRODUCTS_SQL = STAGING_SQL + "SELECT * FROM stg_products"
STAGE_ORDER_PAYMENTS_SQL = STAGING_SQL + "SELECT * FROM stg_order_payments"
STAGE_ORDER_REVIEWS_SQL = STAGING_SQL + "SELECT * FROM stg_order_reviews"
STAGE_GEOLOCATION_SQL = STAGING_SQL + "SELECT * FROM stg_geolocation"
