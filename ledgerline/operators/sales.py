"""The monthly sales mart and the reports and spot checks built on it.

Grain of the mart: one row per (product name, order month). Revenue is the
sum of the staged line prices, ``order_count`` the exact number of distinct
orders, and the average order value their ratio.

Plan shape. Both joins are equi-joins on a single key. The catalogue does
not grow with the data, so Spark broadcasts it; lines and orders both grow,
so their join is a sort-merge or shuffled hash join on ``order_id`` chosen by
Catalyst and re-planned by AQE (which also splits skewed partitions). The
distinct count is planned as a two-level aggregate (first on
``(name, month, order_id)``, then on ``(name, month)``), each with a partial
map-side step, so no single group's orders are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expressions import (
    REVENUE_TYPE,
    decimal_ratio,
    month_range,
    month_start,
    safe_divide,
)
from ledgerline.operators.staging import (
    stg_order_items,
    stg_orders,
    stg_products,
)

MART_COLUMNS = ["product_name", "month", "revenue_usd", "order_count",
                "avg_order_value_usd"]


def join_items_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Staged lines paired with their staged orders (inner; NULL never matches).

    Only the columns the mart needs cross the shuffle: the line's id, order,
    product and price, and the order's time.
    """
    left = items.select("order_item_id", "order_id", "product_id", "price_usd")
    right = orders.select("order_id", F.col("created_at").alias("order_created_at"))
    return left.join(right, "order_id", "inner").select(
        "order_item_id", "order_id", "product_id", "price_usd", "order_created_at")


def join_items_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Staged lines with the catalogue name of their product (inner)."""
    left = items.select("order_item_id", "order_id", "product_id", "price_usd")
    right = products.select("product_id", "product_name")
    return left.join(right, "product_id", "inner").select(
        "order_item_id", "order_id", "product_id", "product_name", "price_usd")


def sales_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Staged lines joined to their order and product: the mart's input rows.

    Columns: order_item_id, order_id, product_id, product_name, price_usd,
    order_created_at, month.
    """
    joined = join_items_orders(items, orders)
    named = joined.join(products.select("product_id", "product_name"),
                        "product_id", "inner")
    return named.withColumn("month", month_start("order_created_at"))


def aggregate_mart(lines: DataFrame, ratio: str = "decimal") -> DataFrame:
    """Group joined lines by (product_name, month) into revenue and distinct orders.

    ``ratio="decimal"`` gives the average as ``decimal(38,20)`` rounded half
    up; ``ratio="double"`` gives ``double(revenue) / order_count``.
    """
    grouped = lines.groupBy("product_name", "month").agg(
        F.sum("price_usd").cast(REVENUE_TYPE).alias("revenue_usd"),
        F.count_distinct("order_id").alias("order_count"),
    )
    if ratio == "double":
        avg = safe_divide(F.col("revenue_usd").cast("double"), F.col("order_count"))
    else:
        avg = decimal_ratio("revenue_usd", "order_count", 20)
    return grouped.select(
        "product_name", "month", "revenue_usd",
        F.col("order_count").cast("bigint").alias("order_count"),
        avg.alias("avg_order_value_usd"),
    )


def sort_mart(mart: DataFrame) -> DataFrame:
    """Month, then product name, ascending, NULLs last."""
    return mart.orderBy(F.asc_nulls_last("month"), F.asc_nulls_last("product_name"))


def monthly_sales_summary(items: DataFrame, orders: DataFrame, products: DataFrame,
                          ratio: str = "decimal") -> DataFrame:
    """The mart from the three staged views, sorted by month then name."""
    return sort_mart(aggregate_mart(sales_lines(items, orders, products), ratio))


def monthly_sales_summary_from_raw(orders_raw: DataFrame, items_raw: DataFrame,
                                   products_raw: DataFrame,
                                   ratio: str = "decimal") -> DataFrame:
    """Stage the raw tables, then build the mart."""
    return monthly_sales_summary(stg_order_items(items_raw), stg_orders(orders_raw),
                                 stg_products(products_raw), ratio)


def sales_report(mart: DataFrame) -> DataFrame:
    """Newest month first, then highest revenue; NULLs first in both."""
    return mart.orderBy(F.desc_nulls_first("month"), F.desc_nulls_first("revenue_usd"),
                        F.asc_nulls_first("product_name"))


def sales_report_top(mart: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of :func:`sales_report` over all months.

    Planned as ``TakeOrderedAndProject``: each partition keeps its own top
    ``n`` and only those rows meet in one task.
    """
    return sales_report(mart).limit(n)


def approx_monthly_sales_summary(items: DataFrame, orders: DataFrame,
                                 products: DataFrame, rsd: float = 0.01) -> DataFrame:
    """The mart with distinct orders estimated by HyperLogLog++.

    Revenue stays exact. The sketch merges map-side, so one shuffle of
    fixed-size sketches replaces the two-level exact distinct count.
    """
    lines = sales_lines(items, orders, products)
    grouped = lines.groupBy("product_name", "month").agg(
        F.sum("price_usd").cast(REVENUE_TYPE).alias("revenue_usd"),
        F.approx_count_distinct("order_id", rsd).alias("order_count_est"),
    )
    return grouped.select(
        "product_name", "month", "revenue_usd",
        F.col("order_count_est").cast("bigint").alias("order_count_est"),
        safe_divide(F.col("revenue_usd").cast("double"),
                    F.col("order_count_est")).alias("avg_order_value_est"),
    )


def raw_product_month_lines(orders_raw: DataFrame, items_raw: DataFrame,
                            products_raw: DataFrame, product_name: str,
                            month_label: str) -> DataFrame:
    """Raw (unstaged) joined lines of one product whose order is in one month.

    The month becomes a half-open range on the order's ``created_at`` so the
    predicate is pushed into the orders scan, and the name filter is pushed
    into the catalogue scan before the join.
    """
    lo, hi = month_range(month_label)
    orders = orders_raw.where(
        (F.col("created_at") >= F.lit(lo).cast("timestamp_ntz"))
        & (F.col("created_at") < F.lit(hi).cast("timestamp_ntz"))
    ).select("order_id", F.col("created_at").cast("timestamp_ntz").alias("order_created_at"))
    products = products_raw.where(F.col("product_name") == F.lit(product_name)) \
        .select("product_id", "product_name")
    items = items_raw.select("order_item_id", "order_id", "product_id", "price_usd")
    return items.join(orders, "order_id", "inner").join(products, "product_id", "inner") \
        .select("order_item_id", "order_id", "product_id", "product_name", "price_usd",
                "order_created_at")


def spot_order_count(orders_raw: DataFrame, items_raw: DataFrame, products_raw: DataFrame,
                     product_name: str, month_label: str) -> DataFrame:
    """Distinct orders holding one named product in one month, over raw tables.

    Always one row; 0 when nothing matches.
    """
    lines = raw_product_month_lines(orders_raw, items_raw, products_raw,
                                    product_name, month_label)
    return lines.agg(F.count_distinct("order_id").cast("bigint").alias("order_count"))


# Reference SQL (DuckDB dialect) for the mart and its reports, used by the
# tests. DuckDB divides decimals in floating point, so the exact
# decimal(38,20) average is formed from integer cents: round half up of
# cents * 10^18 / orders, printed back as a decimal literal.
STAGED_LINES_SQL = """
items AS (
  SELECT order_item_id, order_id, product_id,
         CAST(CAST(price_usd AS VARCHAR) AS DECIMAL(10,2)) AS price_usd
  FROM order_items WHERE order_item_id IS NOT NULL),
orders AS (SELECT order_id, created_at FROM store_orders WHERE order_id IS NOT NULL),
products AS (SELECT product_id, product_name FROM products WHERE product_id IS NOT NULL),
lines AS (
  SELECT p.product_name, CAST(date_trunc('month', o.created_at) AS DATE) AS month,
         i.order_id, i.price_usd, i.order_item_id
  FROM items i JOIN orders o ON i.order_id = o.order_id
  JOIN products p ON i.product_id = p.product_id)
"""

_DECIMAL_AVG_SQL = """
CAST(CASE WHEN cents IS NULL THEN NULL ELSE
  (CASE WHEN cents < 0 THEN '-' ELSE '' END)
  || CAST((abs(cents) * CAST(2000000000000000000 AS HUGEINT) + order_count)
          // (2 * order_count) // CAST(100000000000000000000 AS HUGEINT) AS VARCHAR)
  || '.'
  || lpad(CAST((abs(cents) * CAST(2000000000000000000 AS HUGEINT) + order_count)
               // (2 * order_count) % CAST(100000000000000000000 AS HUGEINT) AS VARCHAR),
          20, '0') END AS DECIMAL(38,20))
"""

MONTHLY_SALES_SUMMARY_SQL = f"""
WITH {STAGED_LINES_SQL},
agg AS (
  SELECT product_name, month, CAST(SUM(price_usd) AS DECIMAL(20,2)) AS revenue_usd,
         CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
  FROM lines GROUP BY product_name, month),
q AS (SELECT *, CAST(revenue_usd * 100 AS HUGEINT) AS cents FROM agg)
SELECT product_name, month, revenue_usd, order_count,
       {_DECIMAL_AVG_SQL} AS avg_order_value_usd
FROM q ORDER BY month NULLS LAST, product_name NULLS LAST
"""

SALES_REPORT_SQL = f"""
SELECT * FROM ({MONTHLY_SALES_SUMMARY_SQL}) m
ORDER BY month DESC NULLS FIRST, revenue_usd DESC NULLS FIRST, product_name NULLS FIRST
"""

SALES_REPORT_TOP_SQL = f"{SALES_REPORT_SQL} LIMIT 10"

JOIN_ITEMS_ORDERS_SQL = """
WITH items AS (
  SELECT order_item_id, order_id, product_id,
         CAST(CAST(price_usd AS VARCHAR) AS DECIMAL(10,2)) AS price_usd
  FROM order_items WHERE order_item_id IS NOT NULL)
SELECT i.order_item_id, i.order_id, i.product_id, i.price_usd, o.created_at AS order_created_at
FROM items i JOIN store_orders o ON i.order_id = o.order_id
WHERE o.order_id IS NOT NULL
"""

JOIN_ITEMS_PRODUCTS_SQL = """
WITH items AS (
  SELECT order_item_id, order_id, product_id,
         CAST(CAST(price_usd AS VARCHAR) AS DECIMAL(10,2)) AS price_usd
  FROM order_items WHERE order_item_id IS NOT NULL)
SELECT i.order_item_id, i.order_id, i.product_id, p.product_name, i.price_usd
FROM items i JOIN products p ON i.product_id = p.product_id
"""

_RAW_PRODUCT_MONTH_SQL = """
SELECT i.order_item_id, i.order_id, i.product_id, p.product_name, i.price_usd,
       o.created_at AS order_created_at
FROM order_items i JOIN store_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
WHERE p.product_name = 'Woolly Bear Plush' AND strftime(o.created_at, '%Y-%m') = '2024-06'
"""

FILTER_PRODUCT_MONTH_SQL = _RAW_PRODUCT_MONTH_SQL

SPOT_ORDER_COUNT_SQL = f"""
SELECT CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
FROM ({_RAW_PRODUCT_MONTH_SQL}) t
"""
