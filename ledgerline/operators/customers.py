"""Customer analytics over orders: lifetime value, cohorts, monthly activity, attribution.

An order row counts for a customer when it has an order id and a user id;
a restated order (one key, several versions) counts once per customer and
month it names. Line revenue comes from the distinct staged order lines.

Plan shape. Every per-customer result is built from a pre-aggregated
``(user_id, month)`` or ``(user_id, order_id)`` table: the first
``groupBy`` runs partially on the map side, so a customer holding a large
share of all orders leaves each input partition as a handful of rows, and
what reaches any later step is bounded by the number of months in the span
or orders of the customer, never by raw rows. Line revenue is summed per
order before it is joined to customers, so that join is one row per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import REVENUE_TYPE, month_start
from ledgerline.operators.staging import STG_ORDER_ITEMS_SQL


def customer_orders(orders: DataFrame) -> DataFrame:
    """Order rows that name both an order and a customer."""
    return orders.where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull())


def order_line_revenue(stg_items: DataFrame) -> DataFrame:
    """Per order id, the sum of its distinct staged lines' prices (NULLs skipped)."""
    return stg_items.distinct().where(F.col("order_id").isNotNull()) \
        .groupBy("order_id").agg(F.sum("price_usd").alias("line_revenue"))


def customer_value(orders: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Per customer: distinct orders, first and last order time, line revenue.

    Orders are reduced to one row per ``(user_id, order_id)``, given their
    order's line revenue by a one-row-per-order join, and summed per
    customer in a single aggregate.
    """
    per_order = customer_orders(orders).groupBy("user_id", "order_id").agg(
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
    with_revenue = per_order.join(order_line_revenue(stg_items), "order_id", "left")
    return with_revenue.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.min("first_at").alias("first_order_at"),
        F.max("last_at").alias("last_order_at"),
        F.coalesce(F.sum("line_revenue"), F.lit(0)).cast(REVENUE_TYPE)
        .alias("line_revenue_usd"))


def customer_months(orders: DataFrame) -> DataFrame:
    """Distinct ``(user_id, month)`` ordering pairs with each customer's first month.

    The window is over at most one row per month of the span per customer,
    so its per-customer partitions stay small whatever the order volume.
    """
    months = customer_orders(orders).where(F.col("created_at").isNotNull()) \
        .select("user_id", month_start("created_at").alias("month")).distinct()
    return months.withColumn(
        "first_month", F.min("month").over(Window.partitionBy("user_id")))


def months_between_starts(start: str, end: str) -> F.Column:
    """Whole calendar months from one month start to another."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def customer_retention_cohorts(orders: DataFrame) -> DataFrame:
    """Customers per first-order month, counted in each later month they ordered."""
    months = customer_months(orders).select(
        F.col("first_month").alias("cohort_month"),
        months_between_starts("first_month", "month").alias("months_since"))
    counts = months.groupBy("cohort_month", "months_since") \
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    sizes = counts.where(F.col("months_since") == 0) \
        .select("cohort_month", F.col("customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).cast("double").alias("retention"))


def monthly_active_customers(orders: DataFrame) -> DataFrame:
    """Per month: distinct customers, those ordering for the first time, distinct orders."""
    active = customer_months(orders).groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(F.col("month") == F.col("first_month")).cast("bigint")
        .alias("new_customers"))
    placed = customer_orders(orders).where(F.col("created_at").isNotNull()) \
        .select(month_start("created_at").alias("month"), "order_id").distinct() \
        .groupBy("month").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    return active.join(placed, "month", "inner") \
        .select("month", "customers", "new_customers", "orders")


def source_revenue(sessions: DataFrame, orders: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Per order month and traffic source of the ordering visit: orders and line revenue."""
    placed = orders.where(F.col("order_id").isNotNull() & F.col("created_at").isNotNull()) \
        .select("order_id", "website_session_id", month_start("created_at").alias("month"))
    visits = sessions.select("website_session_id", "utm_source")
    keyed = placed.join(visits, "website_session_id", "inner") \
        .select("month", "utm_source", "order_id").distinct()
    with_revenue = keyed.join(order_line_revenue(stg_items), "order_id", "left")
    return with_revenue.groupBy("month", "utm_source").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("line_revenue"), F.lit(0)).cast(REVENUE_TYPE)
        .alias("line_revenue_usd"))


# Reference SQL (DuckDB dialect) for the customer queries, used by the tests.
_ORDER_REVENUE_SQL = f"""rev AS (SELECT order_id, SUM(price_usd) AS r
  FROM (SELECT DISTINCT * FROM ({STG_ORDER_ITEMS_SQL})) WHERE order_id IS NOT NULL
  GROUP BY order_id)"""

CUSTOMER_VALUE_SQL = f"""
WITH o AS (SELECT user_id, order_id, created_at FROM store_orders
           WHERE order_id IS NOT NULL AND user_id IS NOT NULL),
{_ORDER_REVENUE_SQL},
uo AS (SELECT DISTINCT user_id, order_id FROM o),
spend AS (SELECT uo.user_id, SUM(rev.r) AS r FROM uo JOIN rev USING (order_id) GROUP BY 1)
SELECT o.user_id, CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders,
       MIN(o.created_at) AS first_order_at, MAX(o.created_at) AS last_order_at,
       CAST(COALESCE(MAX(spend.r), 0) AS DECIMAL(20,2)) AS line_revenue_usd
FROM o LEFT JOIN spend USING (user_id)
GROUP BY o.user_id
"""

_CUSTOMER_MONTHS_SQL = """
o AS (SELECT user_id, order_id, CAST(date_trunc('month', created_at) AS DATE) AS m
      FROM store_orders
      WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT user_id, MIN(m) AS cm FROM o GROUP BY user_id)
"""

CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH {_CUSTOMER_MONTHS_SQL},
um AS (SELECT DISTINCT o.user_id, c.cm,
              (year(o.m) - year(c.cm)) * 12 + month(o.m) - month(c.cm) AS ms
       FROM o JOIN c USING (user_id)),
sz AS (SELECT cm, COUNT(DISTINCT user_id) AS n FROM c GROUP BY cm)
SELECT um.cm AS cohort_month, CAST(um.ms AS INTEGER) AS months_since,
       CAST(COUNT(DISTINCT um.user_id) AS BIGINT) AS customers,
       CAST(sz.n AS BIGINT) AS cohort_size,
       CAST(COUNT(DISTINCT um.user_id) AS DOUBLE) / sz.n AS retention
FROM um JOIN sz USING (cm)
GROUP BY um.cm, um.ms, sz.n
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
WITH {_CUSTOMER_MONTHS_SQL}
SELECT o.m AS month, CAST(COUNT(DISTINCT o.user_id) AS BIGINT) AS customers,
       CAST(COUNT(DISTINCT CASE WHEN c.cm = o.m THEN o.user_id END) AS BIGINT) AS new_customers,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders
FROM o JOIN c USING (user_id)
GROUP BY o.m
"""

SOURCE_REVENUE_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM store_orders
           WHERE order_id IS NOT NULL AND created_at IS NOT NULL),
{_ORDER_REVENUE_SQL},
k AS (SELECT DISTINCT CAST(date_trunc('month', o.created_at) AS DATE) AS month,
             s.utm_source, o.order_id
      FROM o JOIN website_sessions s USING (website_session_id))
SELECT k.month, k.utm_source, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(rev.r), 0) AS DECIMAL(20,2)) AS line_revenue_usd
FROM k LEFT JOIN rev USING (order_id)
GROUP BY k.month, k.utm_source
"""
