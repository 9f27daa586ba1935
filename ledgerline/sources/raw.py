"""Reading the raw store tables.

A raw layer is a folder with one Parquet dataset per table. The source
database calls the orders table ``orders``; its snapshot lands as
``store_orders`` so it does not collide with other ``orders`` tables in a
shared folder, and :data:`RAW_FILES` maps the logical names onto files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Logical raw table name -> dataset name in the raw folder.
RAW_FILES = {
    "orders": "store_orders",
    "store_orders": "store_orders",
    "order_items": "order_items",
    "products": "products",
    "order_item_refunds": "order_item_refunds",
    "users": "users",
    "website_sessions": "website_sessions",
    "website_pageviews": "website_pageviews",
    "employees": "employees",
}

# The tables the store's loaders copy, under their dataset names.
STORE_TABLES = ["store_orders", "order_items", "products", "order_item_refunds",
                "users", "website_sessions", "website_pageviews", "employees"]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that holds it."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def table_path(base: str, name: str) -> str:
    """Path of a raw dataset; a logical name is translated through RAW_FILES."""
    return f"{base.rstrip('/')}/{RAW_FILES.get(name, name)}.parquet"


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Lazily read one raw table; nothing is scanned until an action runs."""
    return spark.read.parquet(table_path(base, name))


@dataclass
class RawLayer:
    """The raw tables of one folder, read on demand and cached per name.

    Caching here is of the ``DataFrame`` object (its plan), not of its rows,
    so two queries over the same layer share one analysed plan.
    """

    spark: SparkSession
    base: str
    _frames: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        key = RAW_FILES.get(name, name)
        if key not in self._frames:
            self._frames[key] = read_raw(self.spark, self.base, key)
        return self._frames[key]

    @property
    def orders(self) -> DataFrame:
        return self.table("orders")

    @property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def refunds(self) -> DataFrame:
        return self.table("order_item_refunds")

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def sessions(self) -> DataFrame:
        return self.table("website_sessions")

    @property
    def pageviews(self) -> DataFrame:
        return self.table("website_pageviews")

    @property
    def employees(self) -> DataFrame:
        return self.table("employees")
