"""The mart's building blocks as jobs of their own, and a margin report beside it.

Each piece of the monthly sales mart (its grouping, each measure, its sort
order and the scalar expressions it relies on) can be run and checked on
its own over the raw tables. ``product_margin`` extends the mart's grain
with line cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.expressions import (
    REVENUE_TYPE,
    cast_timestamp as timestamp_expr,
    month_label as label_expr,
    month_start as month_expr,
    safe_divide as divide_expr,
)
from ledgerline.operators import sales, staging
from ledgerline.plans.jobs import staged_views
from ledgerline.plans.replication import fresh_namespace_name
from ledgerline.session import run_folder
from ledgerline.sources.catalog import create_namespace
from ledgerline.sources.raw import RawLayer
from ledgerline.sources.sinks import CatalogTarget


def _lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    items, orders, products = staged_views(spark, raw_dir)
    return sales.sales_lines(items, orders, products)


def group_product_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The mart's groups: product name and order month, with the lines in each."""
    return _lines(spark, raw_dir).groupBy("product_name", "month") \
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact sum of line prices per group (NULL when every price is NULL)."""
    return _lines(spark, raw_dir).groupBy("product_name", "month") \
        .agg(F.sum("price_usd").cast(REVENUE_TYPE).alias("revenue_usd"))


def order_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact distinct orders per group, as a two-level aggregate."""
    return _lines(spark, raw_dir).groupBy("product_name", "month") \
        .agg(F.count_distinct("order_id").cast("bigint").alias("order_count"))


def avg_order_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per distinct order of the group, unrounded to 20 decimals."""
    return sales.aggregate_mart(_lines(spark, raw_dir)) \
        .select("product_name", "month", "avg_order_value_usd")


def sort_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The mart in its stored order: month, then product name, NULLs last."""
    items, orders, products = staged_views(spark, raw_dir)
    return sales.monthly_sales_summary(items, orders, products)


def cast_timestamp(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each raw order's time beside its zone-less cast."""
    orders = RawLayer(spark, raw_dir).orders
    return orders.select("order_id", F.col("created_at").alias("created_at_raw"),
                         timestamp_expr("created_at").alias("created_at"))


def month_start(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each raw order's time beside the first day of its month."""
    orders = RawLayer(spark, raw_dir).orders
    return orders.select("order_id", "created_at", month_expr("created_at").alias("month"))


def month_label(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each raw order's time beside its ``YYYY-MM`` label."""
    orders = RawLayer(spark, raw_dir).orders
    return orders.select("order_id", "created_at",
                         label_expr("created_at").alias("month_label"))


def safe_divide(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each staged order's average line price: total over lines, NULL for zero lines."""
    orders = staging.stg_orders(RawLayer(spark, raw_dir).orders)
    return orders.select("order_id", "price_usd", "items_purchased",
                         divide_expr(F.col("price_usd").cast("double"),
                                     F.col("items_purchased")).alias("avg_line_price_usd"))


def load_new_namespace(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the catalogue into a namespace that does not exist yet; read it back.

    Creating the namespace is idempotent, so it is done (twice here) before
    the first write instead of failing it.
    """
    namespace = fresh_namespace_name("first_load")
    location = run_folder(spark, namespace)
    create_namespace(spark, namespace, location)
    target = CatalogTarget(spark, namespace, location)
    target.replace(RawLayer(spark, raw_dir).products, "products")
    return target.read("products")


def product_margin(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per product name and order month: revenue, line cost, margin and margin share.

    Same joins and groups as the mart; cost is the sum of the lines'
    ``cogs_usd`` in cents. The share is NULL when revenue is NULL or zero.
    """
    items, orders, products = staged_views(spark, raw_dir)
    lines = items.select("order_id", "product_id", "price_usd", "cogs_usd") \
        .join(orders.select("order_id", month_expr("created_at").alias("month")),
              "order_id", "inner") \
        .join(products.select("product_id", "product_name"), "product_id", "inner")
    grouped = lines.groupBy("product_name", "month").agg(
        F.sum("price_usd").cast(REVENUE_TYPE).alias("revenue_usd"),
        F.sum("cogs_usd").cast(REVENUE_TYPE).alias("cost_usd"))
    margin = (F.col("revenue_usd") - F.col("cost_usd")).cast(REVENUE_TYPE)
    return grouped.select(
        "product_name", "month", "revenue_usd", "cost_usd", margin.alias("margin_usd"),
        divide_expr(margin.cast("double"), F.col("revenue_usd").cast("double"))
        .alias("margin_share"))


# Reference SQL (DuckDB dialect) for these jobs, used by the tests.
_LINES_SQL = sales.STAGED_LINES_SQL
_MONEY = "CAST(CAST({} AS VARCHAR) AS DECIMAL(10,2))"

GROUP_PRODUCT_MONTH_SQL = f"""
WITH {_LINES_SQL}
SELECT product_name, month, CAST(COUNT(*) AS BIGINT) AS lines FROM lines GROUP BY 1, 2"""

REVENUE_SQL = f"""
WITH {_LINES_SQL}
SELECT product_name, month, CAST(SUM(price_usd) AS DECIMAL(20,2)) AS revenue_usd
FROM lines GROUP BY 1, 2"""

ORDER_COUNT_SQL = f"""
WITH {_LINES_SQL}
SELECT product_name, month, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
FROM lines GROUP BY 1, 2"""

AVG_ORDER_VALUE_SQL = f"""
SELECT product_name, month, avg_order_value_usd FROM ({sales.MONTHLY_SALES_SUMMARY_SQL})"""

CAST_TIMESTAMP_SQL = "SELECT order_id, created_at AS created_at_raw, created_at FROM store_orders"

MONTH_START_SQL = """
SELECT order_id, created_at, CAST(date_trunc('month', created_at) AS DATE) AS month
FROM store_orders"""

MONTH_LABEL_SQL = "SELECT order_id, created_at, strftime(created_at, '%Y-%m') AS month_label " \
                  "FROM store_orders"

SAFE_DIVIDE_SQL = f"""
SELECT order_id, {_MONEY.format('price_usd')} AS price_usd, items_purchased,
       CAST({_MONEY.format('price_usd')} AS DOUBLE) / NULLIF(items_purchased, 0)
         AS avg_line_price_usd
FROM store_orders WHERE order_id IS NOT NULL"""

LOAD_NEW_NAMESPACE_SQL = "SELECT * FROM products"

PRODUCT_MARGIN_SQL = f"""
WITH i AS (SELECT order_id, product_id, {_MONEY.format('price_usd')} AS price_usd,
                  {_MONEY.format('cogs_usd')} AS cogs_usd
           FROM order_items WHERE order_item_id IS NOT NULL),
o AS (SELECT order_id, CAST(date_trunc('month', created_at) AS DATE) AS month
      FROM store_orders WHERE order_id IS NOT NULL),
p AS (SELECT product_id, product_name FROM products WHERE product_id IS NOT NULL),
g AS (SELECT p.product_name, o.month, CAST(SUM(i.price_usd) AS DECIMAL(20,2)) AS revenue_usd,
             CAST(SUM(i.cogs_usd) AS DECIMAL(20,2)) AS cost_usd
      FROM i JOIN o ON i.order_id = o.order_id JOIN p ON i.product_id = p.product_id
      GROUP BY 1, 2)
SELECT product_name, month, revenue_usd, cost_usd,
       CAST(revenue_usd - cost_usd AS DECIMAL(20,2)) AS margin_usd,
       CAST(revenue_usd - cost_usd AS DOUBLE) / NULLIF(CAST(revenue_usd AS DOUBLE), 0)
         AS margin_share
FROM g"""
