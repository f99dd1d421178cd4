"""Delivery: promised times, freight by distance, the risk of being late and what lateness does to return.

Late means delivered strictly after the estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.functions import MICROS_PER_DAY, micros_between, month_label, whole_days_between
from bazaarflow.functions.stats import chi2_upper_tail
from bazaarflow.plans.model import Staged
from bazaarflow.plans.revenue import is_delivered_status, is_valid_status
from bazaarflow.plans.staging import STAGING_SQL
from bazaarflow.sources.warehouse import materialize

EARTH_RADIUS_KM = 6371.0

PURCHASED = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
ESTIMATE = "order_estimated_delivery_date"


def _days(total_micros: Column, n: Column) -> Column:
    """Mean days from a sum of microseconds; NULL for no rows."""
    return total_micros.cast("double") / F.when(n > 0, n) / F.lit(float(MICROS_PER_DAY))


def delivery_promises(t: Staged, share: str = "0.95") -> DataFrame:
    """Per route (seller state, buyer state): what delivery time was promised, how often it held, what would have held.

    Counts delivered orders with known purchase, delivery and estimate times,
    once per route however many lines they have on it.  ``needed_days`` is the
    smallest whole number of days within which at least ``share`` (a decimal
    number as text, so that it is exact) of the orders arrived.  Orders are
    counted per route and day first, so the window sees days, not orders.
    """
    taken = micros_between(PURCHASED, DELIVERED)
    orders = (
        t.orders.filter(is_delivered_status())
        .dropna(subset=[PURCHASED, DELIVERED, ESTIMATE])
        .select(
            "order_id",
            "customer_id",
            micros_between(PURCHASED, ESTIMATE).alias("promised"),
            (F.col(DELIVERED) <= F.col(ESTIMATE)).alias("kept"),
            # rounded up: what takes two days and a second isn't there within two days
            (whole_days_between(PURCHASED, DELIVERED) + (taken % MICROS_PER_DAY > 0).cast("int")).alias("days"),
        )
        .join(t.customers.select("customer_id", "customer_state"), "customer_id")
    )
    sent_from = (
        t.order_items.select("order_id", "seller_id")
        .join(t.sellers.select("seller_id", "seller_state"), "seller_id")
        .select("order_id", "seller_state")
        .distinct()
    )
    per_day = (
        orders.join(sent_from, "order_id")
        .groupBy("seller_state", "customer_state", "days")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("promised").cast("decimal(38,0)")).alias("promised"),
            F.count_if("kept").alias("kept"),
        )
    )
    route = Window.partitionBy("seller_state", "customer_state")
    enough = F.sum("n").over(route.orderBy("days")) >= F.lit(share).cast("decimal(18,17)") * F.sum("n").over(route)
    return (
        per_day.withColumn("enough", enough)
        .groupBy("seller_state", "customer_state")
        .agg(
            F.sum("n").alias("orders"),
            _days(F.sum("promised"), F.sum("n")).alias("promised_days"),
            (F.sum("kept") / F.sum("n")).alias("kept_share"),
            F.min(F.when(F.col("enough"), F.col("days"))).alias("needed_days"),
        )
    )


def _distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Great-circle distance of two points in degrees."""
    north, east = (F.radians(F.col(b) - F.col(a)) / 2 for a, b in ((lat_a, lat_b), (lng_a, lng_b)))
    h = F.sin(north) ** 2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.sin(east) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def freight_by_distance(t: Staged, width_km: int = 250) -> DataFrame:
    """Freight, delivery time and lateness of delivered order lines per band of distance from seller to buyer.

    ``from_km`` is where a band of ``width_km`` begins, NULL where the distance
    is unknown: without a seller, zip prefix or usable coordinates.
    """
    places = t.geolocation.filter(
        F.col("geolocation_lat").between(-90, 90) & F.col("geolocation_lng").between(-180, 180)
    )

    def placed(df: DataFrame, who: str) -> DataFrame:
        at = places.select(
            F.col("geolocation_zip_code_prefix").alias(f"{who}_zip_code_prefix"),
            F.col("geolocation_lat").alias(f"{who}_lat"),
            F.col("geolocation_lng").alias(f"{who}_lng"),
        )
        return df.select(f"{who}_id", f"{who}_zip_code_prefix").join(at, f"{who}_zip_code_prefix", "left").drop(f"{who}_zip_code_prefix")

    orders = t.orders.filter(is_delivered_status()).select(
        "order_id",
        "customer_id",
        micros_between(PURCHASED, DELIVERED).alias("taken"),
        (F.col(DELIVERED) > F.col(ESTIMATE)).alias("late"),
    )
    km = _distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    lines = (
        t.order_items.select("order_id", "seller_id", "price", "freight_value")
        .join(orders.join(placed(t.customers, "customer"), "customer_id"), "order_id")
        .join(placed(t.sellers, "seller"), "seller_id", "left")
        .withColumn("from_km", (F.floor(km / width_km) * width_km).cast("int"))
    )
    freight, price = F.sum("freight_value").cast("double"), F.sum("price").cast("double")
    return lines.groupBy("from_km").agg(
        F.count(F.lit(1)).alias("lines"),
        (freight / F.count(F.lit(1))).alias("avg_freight"),
        (freight / F.when(price != 0, price)).alias("freight_ratio"),
        _days(F.sum(F.col("taken").cast("decimal(38,0)")), F.count("taken")).alias("avg_delivery_days"),
        (F.count_if("late") / F.count(F.lit(1))).alias("late_share"),
    )


def late_delivery_vs_return(t: Staged) -> DataFrame:
    """Whether people whose first order came late return less often: one row with counts, difference and test.

    Older buyers had more time to return, and states differ in both, so people
    are compared within their first month and state (Cochran-Mantel-Haenszel).
    ``rate_difference`` is late minus on time.  A return is a valid order
    purchased after the first one was delivered.  Someone whose first order
    isn't delivered, or lacks a time, is left out.
    """
    orders = (
        t.orders.filter(is_valid_status())
        .select("order_id", "customer_id", "order_status", PURCHASED, DELIVERED, ESTIMATE)
        .join(t.customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
    )
    time = F.col(PURCHASED)
    first = F.min_by(
        F.struct("order_status", PURCHASED, DELIVERED, ESTIMATE, "customer_state"),
        F.struct(time.isNotNull(), time, "order_id"),
    )
    people = (
        orders.groupBy("customer_unique_id")
        .agg(first.alias("first"), F.max(PURCHASED).alias("last"))
        .select("first.*", "last")
        .filter(is_delivered_status())
        .dropna(subset=[PURCHASED, DELIVERED, ESTIMATE])
        .select(
            month_label(PURCHASED).alias("month"),
            "customer_state",
            (F.col(DELIVERED) > F.col(ESTIMATE)).alias("late"),
            (F.col("last") > F.col(DELIVERED)).alias("returned"),
        )
    )
    late, returned = F.col("late"), F.col("returned")
    groups = people.groupBy("month", "customer_state").agg(
        F.count_if(late).alias("n1"),
        F.count_if(~late).alias("n0"),
        F.count_if(late & returned).alias("r1"),
        F.count_if(~late & returned).alias("r0"),
    )
    n1, n0, r1, r0 = (F.col(c).cast("double") for c in ("n1", "n0", "r1", "r0"))
    n, r = n1 + n0, r1 + r0

    def over_both(value: Column) -> Column:
        """The sum over groups that hold late and other people."""
        return F.sum(F.when((n1 > 0) & (n0 > 0), value))

    sums = groups.agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n1", "n0", "r1", "r0")),
        over_both((r1 * n0 - r0 * n1) / n).alias("difference"),
        over_both(n1 * n0 / n).alias("weight"),
        over_both(r1 - n1 * r / n).alias("surplus"),
        over_both(n1 * n0 * r * (n - r) / (n * n * (n - 1))).alias("variance"),
    )
    chi_square = F.col("surplus") ** 2 / F.when(F.col("variance") > 0, F.col("variance"))
    return sums.select(
        F.col("n1").alias("late_people"),
        F.col("n0").alias("on_time_people"),
        F.col("r1").alias("late_returned"),
        F.col("r0").alias("on_time_returned"),
        (F.col("difference") / F.col("weight")).alias("rate_difference"),
        chi_square.alias("chi_square"),
        chi2_upper_tail(chi_square, F.lit(1)).alias("p_value"),
    )


def late_delivery_risk(t: Staged, days: int = 90) -> DataFrame:
    """The probability that each order of the last ``days`` days comes late, from what is known at purchase.

    A logistic regression on the promised time, the buyer's state and whether
    anything is sent from another state.  It learns from earlier orders that
    were delivered before these days began, so nothing later changes a risk;
    without any such order all risks are NULL.  Orders lacking a purchase time
    or an estimate are left out.

    Orders are counted per combination of whole days and states before the
    fit, so its input stays small however many orders there are.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    sent_from = (
        t.order_items.select("order_id", "seller_id")
        .join(t.sellers.select("seller_id", "seller_state"), "seller_id")
        .groupBy("order_id")
        .agg(F.min("seller_state").alias("from_a"), F.max("seller_state").alias("from_b"))
    )
    state = F.coalesce("customer_state", F.lit("unknown"))
    promised = whole_days_between(PURCHASED, ESTIMATE).cast("double")
    orders = materialize(
        t.orders.dropna(subset=[PURCHASED, ESTIMATE])
        .join(t.customers.select("customer_id", "customer_state"), "customer_id", "left")
        .join(sent_from, "order_id", "left")
        .select(
            "order_id",
            F.col(PURCHASED).alias("purchased"),
            F.col(DELIVERED).alias("delivered"),
            (F.col(DELIVERED) > F.col(ESTIMATE)).cast("double").alias("late"),
            promised.alias("promised"),
            state.alias("state"),
            F.coalesce((F.col("from_a") != state) | (F.col("from_b") != state), F.lit(True)).cast("double").alias("afar"),
        )
    )
    begin = orders.agg((F.max("purchased") - F.expr(f"INTERVAL '{int(days)}' DAY")).alias("begin"))
    orders = orders.crossJoin(F.broadcast(begin))
    recent = orders.filter(F.col("purchased") >= F.col("begin"))
    facts = ["promised", "state", "afar"]
    known = materialize(
        orders.filter((F.col("purchased") < F.col("begin")) & (F.col("delivered") < F.col("begin")))
        .groupBy("late", *facts)
        .agg(F.count(F.lit(1)).cast("double").alias("orders"))
        .coalesce(1)
        .sortWithinPartitions("late", *facts)
    )
    if known.isEmpty():
        return recent.select("order_id", F.lit(None).cast("double").alias("late_risk"))
    model = Pipeline(
        stages=[
            StringIndexer(inputCol="state", outputCol="state_number", stringOrderType="alphabetAsc", handleInvalid="keep"),
            OneHotEncoder(inputCol="state_number", outputCol="state_flags", dropLast=False),
            VectorAssembler(inputCols=["promised", "state_flags", "afar"], outputCol="features"),
            # a slight penalty keeps the fit finite where a state has no late order
            LogisticRegression(labelCol="late", weightCol="orders", regParam=1e-4),
        ]
    ).fit(known)
    return model.transform(recent).select("order_id", vector_to_array("probability")[1].alias("late_risk"))


# Reference SQL (DuckDB) over the raw exports ----------------------------------

DELIVERY_PROMISES_SQL = STAGING_SQL + """, routes AS (
  SELECT DISTINCT o.order_id, s.seller_state, c.customer_state,
    date_diff('microsecond', order_purchase_timestamp, order_estimated_delivery_date) AS promised,
    order_delivered_customer_date <= order_estimated_delivery_date AS kept,
    date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) AS taken
  FROM stg_orders o JOIN stg_customers c USING (customer_id)
  JOIN stg_order_items i ON i.order_id = o.order_id JOIN stg_sellers s ON s.seller_id = i.seller_id
  WHERE order_status = 'delivered' AND promised IS NOT NULL AND taken IS NOT NULL
)
SELECT seller_state, customer_state, count(*) AS orders, avg(promised) / 86400000000 AS promised_days,
  avg(CAST(kept AS INTEGER)) AS kept_share,
  -- the order that completes the 95 %, in whole numbers
  CAST(ceil(list_sort(list(taken))[(95 * count(*) + 99) // 100] / 86400000000) AS INTEGER) AS needed_days
FROM routes GROUP BY ALL"""

FREIGHT_BY_DISTANCE_SQL = STAGING_SQL + """, places AS (
  SELECT geolocation_zip_code_prefix AS zip, radians(geolocation_lat) AS lat, radians(geolocation_lng) AS lng
  FROM stg_geolocation WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180
),
sold AS (
  SELECT i.price, i.freight_value,
    date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) AS taken,
    coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS late,
    -- distance by the straight line through the sphere
    CASE WHEN a.zip IS NOT NULL AND b.zip IS NOT NULL THEN 2 * 6371 * asin(least(1, sqrt((cos(a.lat) * cos(a.lng) - cos(b.lat) * cos(b.lng)) ** 2
      + (cos(a.lat) * sin(a.lng) - cos(b.lat) * sin(b.lng)) ** 2 + (sin(a.lat) - sin(b.lat)) ** 2) / 2)) END AS km
  FROM stg_order_items i JOIN stg_orders o USING (order_id) JOIN stg_customers c USING (customer_id)
  LEFT JOIN stg_sellers s ON s.seller_id = i.seller_id
  LEFT JOIN places a ON a.zip = s.seller_zip_code_prefix LEFT JOIN places b ON b.zip = c.customer_zip_code_prefix
  WHERE order_status = 'delivered'
)
SELECT CAST(floor(km / 250) * 250 AS INTEGER) AS from_km, count(*) AS lines,
  CAST(sum(freight_value) AS DOUBLE) / count(*) AS avg_freight,
  CAST(sum(freight_value) AS DOUBLE) / nullif(CAST(sum(price) AS DOUBLE), 0) AS freight_ratio,
  avg(taken) / 86400000000 AS avg_delivery_days, avg(CAST(late AS INTEGER)) AS late_share
FROM sold GROUP BY ALL"""

#: All columns of :func:`late_delivery_vs_return` but ``p_value``.
LATE_DELIVERY_VS_RETURN_SQL = STAGING_SQL + """, bought AS (
  SELECT customer_unique_id AS person, customer_state AS state, o.*,
    row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp NULLS FIRST, order_id) AS k
  FROM stg_orders o JOIN stg_customers c USING (customer_id) WHERE order_status NOT IN ('canceled', 'unavailable')
),
people AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, state,
    order_delivered_customer_date > order_estimated_delivery_date AS late,
    EXISTS (SELECT 1 FROM bought b WHERE b.person = a.person
      AND b.order_purchase_timestamp > a.order_delivered_customer_date) AS returned
  FROM bought a WHERE k = 1 AND order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND late IS NOT NULL
),
strata AS (
  SELECT count(*) AS n, count(*) FILTER (late) AS n1, count(*) FILTER (NOT late) AS n0,
    count(*) FILTER (returned) AS r, count(*) FILTER (late AND returned) AS r1, count(*) FILTER (NOT late AND returned) AS r0
  FROM people GROUP BY month, state
),
mixed AS (SELECT * FROM strata WHERE n1 > 0 AND n0 > 0)
SELECT * FROM (SELECT CAST(coalesce(sum(n1), 0) AS BIGINT) AS late_people, CAST(coalesce(sum(n0), 0) AS BIGINT) AS on_time_people,
    CAST(coalesce(sum(r1), 0) AS BIGINT) AS late_returned, CAST(coalesce(sum(r0), 0) AS BIGINT) AS on_time_returned FROM strata),
  (SELECT sum(n1 * n0 / n * (r1 / n1 - r0 / n0)) / sum(n1 * n0 / n) AS rate_difference,
    sum(r1 - n1 * r / n) ** 2 / nullif(sum(n1 * n0 * r * (n - r) / (n * n * (n - 1))), 0) AS chi_square FROM mixed)"""
