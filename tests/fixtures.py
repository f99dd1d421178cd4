"""Small raw export tables built in memory for unit tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarflow.sources.exports import RAW_SCHEMAS


def raw_frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    """A raw export with its declared schema; list order is file order."""
    return spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1)


def five_orders(spark: SparkSession) -> dict[str, DataFrame]:
    """Five orders of four people in 2018, with items, products and reviews."""
    orders = [
        ("o1", "c1", "delivered", "2018-01-01", "2018-01-01 12:00:00", "2018-01-03 12:00:00",
         "2018-01-10 12:00:00", "2018-01-10"),
        ("o2", "c2", "delivered", "2018-03-01", "2018-03-01 12:00:00", "2018-03-02 12:00:00",
         "2018-03-05", "2018-03-15"),
        ("o3", "c3", "delivered", "2018-01-15", "2018-01-16", "2018-01-18", "2018-02-04", "2018-01-25"),
        ("o4", "c4", "canceled", "2018-02-01", None, None, None, "2018-02-20"),
        ("o5", "c5", "shipped", "2018-03-10", "2018-03-11", "2018-03-14", None, "2018-03-25"),
    ]
    customers = [
        ("c1", "u1", "01001", "sao paulo", " SP "),
        ("c2", "u1", "20001", "rio", "RJ"),
        ("c3", "u2", "01002", "sao paulo", "sp"),
        ("c4", "u3", "20002", "rio", "RJ"),
        ("c5", "u4", "01003", "sao paulo", "SP"),
    ]
    items = [
        ("o1", 1, "p1", "s1", "2018-01-02", "100", "10"),
        ("o1", 2, "p2", "s2", "2018-01-02", "50", "5"),
        ("o2", 1, "p1", "s1", "2018-03-02", "150", "15"),
        ("o3", 1, "p3", "s3", "2018-01-17", "400", "30"),
        ("o4", 1, "p2", "s2", "2018-02-02", "70", "7"),
        ("o5", 1, "p2", "s2", "2018-03-11", "20", "2"),
    ]
    products = [
        ("p1", " brinquedos ", 10, 100, 1, 500, 10, 10, 10),
        ("p2", "livros", 10, 100, 1, 500, 10, 10, 10),
        ("p3", None, 10, 100, 1, 500, 10, 10, 10),
    ]
    translation = [("brinquedos", "toys"), ("livros", "books")]
    reviews = [
        ("r1", "o1", 2, None, None, "2018-01-11", "2018-01-12 00:00:00"),
        ("r2", "o1", 4, None, None, "2018-01-12", "2018-01-14 00:00:00"),
        ("r3", "o2", 5, None, None, "2018-03-06", "2018-03-07 00:00:00"),
        ("r4", "o5", 1, None, None, "2018-03-27", "2018-03-28 00:00:00"),
    ]
    sellers = [("s1", "01001", "sao paulo", "SP"), ("s2", "20001", "rio", "RJ"), ("s3", "01002", "x", "SP")]
    payments = [("o1", 1, "boleto", 1, "165"), ("o2", 1, "credit_card", 3, "165")]
    geolocation = [("01001", -23.5, -46.6, "sao paulo", "SP")]
    return {
        "shop_orders": raw_frame(spark, "shop_orders", orders),
        "customers": raw_frame(spark, "customers", customers),
        "order_items": raw_frame(spark, "order_items", items),
        "products": raw_frame(spark, "products", products),
        "category_translation": raw_frame(spark, "category_translation", translation),
        "order_reviews": raw_frame(spark, "order_reviews", reviews),
        "sellers": raw_frame(spark, "sellers", sellers),
        "order_payments": raw_frame(spark, "order_payments", payments),
        "geolocation": raw_frame(spark, "geolocation", geolocation),
    }
