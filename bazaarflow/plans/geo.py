"""Buyer locations from the zip-prefix geolocation table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.plans.model import Staged


def customer_geolocation(t: Staged) -> DataFrame:
    """Each staged customer with the mean coordinates of its zip prefix.

    Prefixes match exactly as text (no padding or trimming), so a prefix
    that lost its leading zero finds no coordinates.  The staged geolocation
    has one row per prefix, so the left join never multiplies customers.
    """
    geo = t.geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
        "geolocation_lat",
        "geolocation_lng",
    )
    return t.customers.select(
        "customer_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    ).join(geo, "customer_zip_code_prefix", "left").select(
        "customer_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "geolocation_lat",
        "geolocation_lng",
    )


def _geolocation_sql() -> str:
    from bazaarflow.plans.staging import STAGING_SQL

    return STAGING_SQL + """SELECT c.customer_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
  g.geolocation_lat, g.geolocation_lng
FROM stg_customers c LEFT JOIN stg_geolocation g ON g.geolocation_zip_code_prefix = c.customer_zip_code_prefix"""


# Reference SQL (DuckDB) over the raw exports.
CUSTOMER_GEOLOCATION_SQL = _geolocation_sql()
