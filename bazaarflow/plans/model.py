"""The bundle of staged tables that every view is built from."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bazaarflow.plans import staging
from bazaarflow.sources.exports import Exports
from bazaarflow.sources.warehouse import materialize, read_table

STAGED_TABLES: dict[str, str] = {
    "orders": "stg_orders",
    "order_items": "stg_order_items",
    "customers": "stg_customers",
    "sellers": "stg_sellers",
    "products": "stg_products",
    "order_payments": "stg_order_payments",
    "order_reviews": "stg_order_reviews",
    "geolocation": "stg_geolocation",
}


class Staged:
    """Staged DataFrames by short name (orders, order_items, customers, ...).

    ``known_orders`` has the orders whose customer exists, with that
    customer's state and person.

    Built lazily: a query only plans the cleaners of the tables it touches,
    and each cleaner is planned once per bundle.
    """

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = {"known_orders": self._known_orders} | builders
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._frames:
            if name not in self._builders:
                raise AttributeError(name)
            self._frames[name] = self._builders[name]()
        return self._frames[name]

    def stored(self, **columns: tuple[str, ...]) -> "Staged":
        """These tables, each cleaned once and stored when first used, for jobs that read them many times.

        ``columns`` names those to keep of a table; the others keep all.
        """

        def build(name: str) -> DataFrame:
            table = getattr(self, name)
            return materialize(table.select(*columns[name]) if name in columns else table)

        bundle = Staged({name: (lambda n=name: build(n)) for name in self._builders if name != "known_orders"})
        bundle._builders["known_orders"] = lambda: materialize(bundle._known_orders())
        return bundle

    def _known_orders(self) -> DataFrame:
        """Orders whose customer exists, with that customer's state and person."""
        customers = self.customers.select("customer_id", "customer_state", "customer_unique_id")
        return self.orders.drop("customer_state", "customer_unique_id").join(customers, "customer_id")

    @classmethod
    def from_raw(cls, raw: Exports | dict[str, DataFrame]) -> "Staged":
        """Clean raw exports on the fly."""
        return cls(
            {
                "orders": lambda: staging.stage_orders(raw["shop_orders"]),
                "order_items": lambda: staging.stage_order_items(raw["order_items"]),
                "customers": lambda: staging.stage_customers(raw["customers"]),
                "sellers": lambda: staging.stage_sellers(raw["sellers"]),
                "products": lambda: staging.stage_products(
                    raw["products"], raw["category_translation"]
                ),
                "order_payments": lambda: staging.stage_order_payments(raw["order_payments"]),
                "order_reviews": lambda: staging.stage_order_reviews(raw["order_reviews"]),
                "geolocation": lambda: staging.stage_geolocation(raw["geolocation"]),
            }
        )

    @classmethod
    def from_exports(cls, spark: SparkSession, source_dir: str) -> "Staged":
        """Clean the raw exports found in ``source_dir``."""
        return cls.from_raw(Exports(spark, source_dir))

    @classmethod
    def from_warehouse(cls, spark: SparkSession, root: str) -> "Staged":
        """Read staging tables already written under ``root``."""
        return cls(
            {short: (lambda n=name: read_table(spark, root, n)) for short, name in STAGED_TABLES.items()}
        )
