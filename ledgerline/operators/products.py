"""Product analytics: launches, refunds, refund-adjusted sales and cross-selling.

Lines are the distinct staged order lines; refunds the distinct raw refund
rows, amounts rounded to cents as staging rounds prices.

Plan shape. Joins between lines and refunds are on ``order_item_id``, a
near-unique key, so no join key is hot even when one product sells on most
lines; the per-product aggregates that follow run partially on the map
side. The cross-sell pairs are formed per order from its *distinct*
primary and add-on products, so an order contributes at most
``products x products`` pairs however many lines it repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expressions import REVENUE_TYPE, cast_money
from ledgerline.operators.sales import sales_lines
from ledgerline.operators.staging import STG_ORDER_ITEMS_SQL, STG_ORDERS_SQL, STG_PRODUCTS_SQL

MICROS_PER_DAY = 86_400_000_000
LAUNCH_WINDOW_DAYS = 30


def distinct_refunds(refunds: DataFrame) -> DataFrame:
    """Distinct refund rows with the amount in exact cents."""
    return refunds.distinct().select(
        "order_item_refund_id", "created_at", "order_item_id", "order_id",
        cast_money("refund_amount_usd").alias("refund_usd"))


def days_between(start: str, end: str) -> F.Column:
    """Fractional days from ``start`` to ``end`` at microsecond precision."""
    return (F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)).cast("double")
            / F.lit(float(MICROS_PER_DAY)))


def refund_lag(stg_items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per product: refund-line pairs, mean and longest days from sale to refund."""
    lines = stg_items.distinct().where(
        F.col("created_at").isNotNull() & F.col("product_id").isNotNull()
    ).select("order_item_id", "product_id", F.col("created_at").alias("sold_at"))
    refunded = refunds.distinct().where(F.col("created_at").isNotNull()) \
        .select("order_item_id", F.col("created_at").alias("refunded_at"))
    pairs = lines.join(refunded, "order_item_id", "inner") \
        .select("product_id", days_between("sold_at", "refunded_at").alias("lag_days"))
    return pairs.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("refunds"),
        F.avg("lag_days").alias("avg_lag_days"),
        F.max("lag_days").alias("max_lag_days"))


def product_refund_rate(stg_items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per product: distinct lines sold, lines refunded at least once, share and amount."""
    lines = stg_items.where(F.col("product_id").isNotNull()) \
        .select("product_id", "order_item_id").distinct()
    per_line = distinct_refunds(refunds).groupBy("order_item_id").agg(
        F.coalesce(F.sum("refund_usd"), F.lit(0)).alias("refund_usd"))
    joined = lines.join(per_line.withColumn("refunded", F.lit(True)),
                        "order_item_id", "left")
    return joined.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines_sold"),
        F.count_if(F.col("refunded")).cast("bigint").alias("lines_refunded"),
        F.coalesce(F.sum("refund_usd"), F.lit(0)).cast(REVENUE_TYPE).alias("refunded_usd"),
    ).select("product_id", "lines_sold", "lines_refunded",
             (F.col("lines_refunded") / F.col("lines_sold")).cast("double")
             .alias("refund_rate"), "refunded_usd")


def _sold_and_refunded(stg_items: DataFrame, stg_orders: DataFrame,
                       stg_products: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per (product name, order month): revenue, number of refunds and refunded amount.

    A refund counts once per group: the group's lines are first summed by
    ``order_item_id``, and each sum meets the line's distinct refunds.
    """
    per_line = sales_lines(stg_items, stg_orders, stg_products) \
        .groupBy("product_name", "month", "order_item_id").agg(F.sum("price_usd").alias("revenue"))
    per_refund = distinct_refunds(refunds).groupBy("order_item_id") \
        .agg(F.sum("refund_usd").alias("refund"), F.count("*").alias("refunds"))
    joined = per_line.join(per_refund, "order_item_id", "left").groupBy("product_name", "month").agg(
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue_usd"),
        F.sum("refunds").alias("refunds"), F.sum("refund").alias("refunds_usd"))
    return joined.select(
        "product_name", "month", "revenue_usd", F.coalesce("refunds", F.lit(0)).cast("bigint").alias("refunds"),
        F.coalesce("refunds_usd", F.lit(0)).cast(REVENUE_TYPE).alias("refunds_usd"))


def refund_adjusted_sales(stg_items: DataFrame, stg_orders: DataFrame,
                          stg_products: DataFrame, refunds: DataFrame) -> DataFrame:
    """The mart's revenue per (product name, order month) less refunds on its lines."""
    return _sold_and_refunded(stg_items, stg_orders, stg_products, refunds).select(
        "product_name", "month", "revenue_usd", "refunds_usd",
        (F.col("revenue_usd") - F.col("refunds_usd")).cast(REVENUE_TYPE).alias("net_revenue_usd"))


def refund_share_by_month(stg_items: DataFrame, stg_orders: DataFrame,
                          stg_products: DataFrame, refunds: DataFrame) -> DataFrame:
    """Refunds per (product name, order month) and their share of the revenue.

    The month is that of the sale, whenever the refund came. The share is NULL
    without revenue, and above 1 when more was refunded than sold.
    """
    share = F.col("refunds_usd").cast("double") / F.nullif(F.col("revenue_usd").cast("double"), F.lit(0.0))
    return _sold_and_refunded(stg_items, stg_orders, stg_products, refunds).withColumn("refunded_share", share)


def product_launch_sales(products: DataFrame, stg_items: DataFrame,
                         window_days: int = LAUNCH_WINDOW_DAYS) -> DataFrame:
    """Per catalogue product: launch time, first sale and lines sold in the launch window."""
    launches = products.where(F.col("product_id").isNotNull()) \
        .groupBy("product_id").agg(F.min("created_at").alias("launched_at"))
    lines = stg_items.where(F.col("product_id").isNotNull() & F.col("created_at").isNotNull()) \
        .select("product_id", "order_item_id", "created_at")
    first_sale = lines.groupBy("product_id").agg(F.min("created_at").alias("first_sale_at"))
    in_window = lines.join(launches, "product_id", "inner").where(
        (F.col("created_at") >= F.col("launched_at"))
        & (F.col("created_at") < F.col("launched_at") + F.expr(f"INTERVAL {window_days} DAYS"))
    ).select("product_id", "order_item_id").distinct() \
        .groupBy("product_id").agg(F.count(F.col("order_item_id")).alias("lines_30d"))
    out = launches.join(first_sale, "product_id", "left").join(in_window, "product_id", "left")
    return out.select(
        "product_id", "launched_at", "first_sale_at",
        F.when(F.col("launched_at").isNotNull(),
               F.coalesce(F.col("lines_30d"), F.lit(0))).cast("bigint").alias("lines_30d"))


def cross_sell_matrix(stg_items: DataFrame) -> DataFrame:
    """Per (primary product, add-on product): orders carrying both, and the share."""
    lines = stg_items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    primary = lines.where(F.col("is_primary_item") == F.lit(True)) \
        .select("order_id", F.col("product_id").alias("primary_product_id")).distinct()
    addon = lines.where(F.col("is_primary_item") == F.lit(False)) \
        .select("order_id", F.col("product_id").alias("addon_product_id")).distinct()
    pairs = primary.join(addon, "order_id", "inner") \
        .where(F.col("primary_product_id") != F.col("addon_product_id"))
    counts = pairs.groupBy("primary_product_id", "addon_product_id") \
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
    primary_orders = primary.groupBy("primary_product_id") \
        .agg(F.count(F.lit(1)).cast("bigint").alias("primary_orders"))
    return counts.join(primary_orders, "primary_product_id", "inner").select(
        "primary_product_id", "addon_product_id", "orders", "primary_orders",
        (F.col("orders") / F.col("primary_orders")).cast("double").alias("share"))


# Reference SQL (DuckDB dialect) for the product queries, used by the tests.
_MONEY = "CAST(CAST({} AS VARCHAR) AS DECIMAL(10,2))"
_LINES_SQL = f"lines AS (SELECT DISTINCT * FROM ({STG_ORDER_ITEMS_SQL}))"

REFUND_LAG_SQL = f"""
WITH {_LINES_SQL}, r AS (SELECT DISTINCT * FROM order_item_refunds)
SELECT l.product_id, CAST(COUNT(*) AS BIGINT) AS refunds,
       AVG((epoch_us(r.created_at) - epoch_us(l.created_at)) / 86400000000.0) AS avg_lag_days,
       MAX((epoch_us(r.created_at) - epoch_us(l.created_at)) / 86400000000.0) AS max_lag_days
FROM lines l JOIN r ON r.order_item_id = l.order_item_id
WHERE l.created_at IS NOT NULL AND r.created_at IS NOT NULL AND l.product_id IS NOT NULL
GROUP BY l.product_id
"""

PRODUCT_REFUND_RATE_SQL = f"""
WITH {_LINES_SQL},
l AS (SELECT DISTINCT product_id, order_item_id FROM lines WHERE product_id IS NOT NULL),
r AS (SELECT order_item_id, SUM({_MONEY.format('refund_amount_usd')}) AS amt
      FROM (SELECT DISTINCT * FROM order_item_refunds) GROUP BY order_item_id)
SELECT l.product_id, CAST(COUNT(*) AS BIGINT) AS lines_sold,
       CAST(COUNT(r.order_item_id) AS BIGINT) AS lines_refunded,
       CAST(COUNT(r.order_item_id) AS DOUBLE) / COUNT(*) AS refund_rate,
       CAST(COALESCE(SUM(r.amt), 0) AS DECIMAL(20,2)) AS refunded_usd
FROM l LEFT JOIN r USING (order_item_id)
GROUP BY l.product_id
"""

REFUND_ADJUSTED_SALES_SQL = f"""
WITH i AS ({STG_ORDER_ITEMS_SQL}), o AS ({STG_ORDERS_SQL}), p AS ({STG_PRODUCTS_SQL}),
sold AS (SELECT i.order_item_id, i.price_usd, p.product_name,
                CAST(date_trunc('month', o.created_at) AS DATE) AS month
         FROM i JOIN o ON i.order_id = o.order_id JOIN p ON i.product_id = p.product_id),
rev AS (SELECT product_name, month, CAST(SUM(price_usd) AS DECIMAL(20,2)) AS revenue_usd
        FROM sold GROUP BY product_name, month),
gl AS (SELECT DISTINCT product_name, month, order_item_id FROM sold),
rf AS (SELECT DISTINCT * FROM order_item_refunds),
ref AS (SELECT gl.product_name, gl.month, SUM({_MONEY.format('rf.refund_amount_usd')}) AS r
        FROM gl JOIN rf ON rf.order_item_id = gl.order_item_id GROUP BY 1, 2)
SELECT rev.product_name, rev.month, rev.revenue_usd,
       CAST(COALESCE(ref.r, 0) AS DECIMAL(20,2)) AS refunds_usd,
       CAST(rev.revenue_usd - COALESCE(ref.r, 0) AS DECIMAL(20,2)) AS net_revenue_usd
FROM rev LEFT JOIN ref ON rev.product_name IS NOT DISTINCT FROM ref.product_name
                      AND rev.month IS NOT DISTINCT FROM ref.month
"""

REFUND_SHARE_BY_MONTH_SQL = f"""
WITH sold AS (SELECT i.order_item_id, i.price_usd, p.product_name, CAST(date_trunc('month', o.created_at) AS DATE) AS month
              FROM ({STG_ORDER_ITEMS_SQL}) i JOIN ({STG_ORDERS_SQL}) o USING (order_id) JOIN ({STG_PRODUCTS_SQL}) p USING (product_id)),
back AS (SELECT s.product_name, s.month, COUNT(DISTINCT r.order_item_refund_id) AS refunds, SUM({_MONEY.format('r.refund_amount_usd')}) AS amount
         FROM (SELECT DISTINCT product_name, month, order_item_id FROM sold) s
         JOIN (SELECT DISTINCT * FROM order_item_refunds) r USING (order_item_id) GROUP BY ALL),
revenue AS (SELECT product_name, month, SUM(price_usd) AS revenue_usd FROM sold GROUP BY ALL)
SELECT v.product_name, v.month, v.revenue_usd, COALESCE(b.refunds, 0) AS refunds, COALESCE(b.amount, 0) AS refunds_usd,
       CAST(COALESCE(b.amount, 0) AS DOUBLE) / NULLIF(CAST(v.revenue_usd AS DOUBLE), 0) AS refunded_share
FROM revenue v LEFT JOIN back b ON v.product_name IS NOT DISTINCT FROM b.product_name AND v.month IS NOT DISTINCT FROM b.month
"""

PRODUCT_LAUNCH_SALES_SQL = f"""
WITH la AS (SELECT product_id, MIN(created_at) AS launched_at FROM products
            WHERE product_id IS NOT NULL GROUP BY product_id),
{_LINES_SQL},
li AS (SELECT * FROM lines WHERE product_id IS NOT NULL AND created_at IS NOT NULL),
fs AS (SELECT product_id, MIN(created_at) AS f FROM li GROUP BY product_id),
w AS (SELECT li.product_id, COUNT(DISTINCT li.order_item_id) AS n
      FROM li JOIN la USING (product_id)
      WHERE li.created_at >= la.launched_at AND li.created_at < la.launched_at + INTERVAL 30 DAY
      GROUP BY li.product_id)
SELECT la.product_id, la.launched_at, fs.f AS first_sale_at,
       CAST(CASE WHEN la.launched_at IS NULL THEN NULL ELSE COALESCE(w.n, 0) END AS BIGINT)
         AS lines_30d
FROM la LEFT JOIN fs USING (product_id) LEFT JOIN w USING (product_id)
"""

CROSS_SELL_MATRIX_SQL = f"""
WITH li AS (SELECT * FROM ({STG_ORDER_ITEMS_SQL})
            WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
p AS (SELECT DISTINCT order_id, product_id FROM li WHERE is_primary_item = TRUE),
a AS (SELECT DISTINCT order_id, product_id FROM li WHERE is_primary_item = FALSE),
pr AS (SELECT product_id, COUNT(DISTINCT order_id) AS n FROM p GROUP BY product_id)
SELECT p.product_id AS primary_product_id, a.product_id AS addon_product_id,
       CAST(COUNT(DISTINCT p.order_id) AS BIGINT) AS orders, CAST(pr.n AS BIGINT) AS primary_orders,
       CAST(COUNT(DISTINCT p.order_id) AS DOUBLE) / pr.n AS share
FROM p JOIN a ON p.order_id = a.order_id AND p.product_id <> a.product_id
JOIN pr ON pr.product_id = p.product_id
GROUP BY p.product_id, a.product_id, pr.n
"""
