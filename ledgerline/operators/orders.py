"""Orders as wide rows, and the visits that led to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import REVENUE_TYPE, cast_money, month_start
from ledgerline.operators.running import with_running_totals
from ledgerline.operators.staging import STG_ORDER_ITEMS_SQL
from ledgerline.session import require_checkpoint_root


def order_heads(orders: DataFrame) -> DataFrame:
    """Per order id its time, visit and customer, from the earliest of its rows.

    Equal times go by the smaller visit, then customer; NULLs come last.
    """
    first = F.min(F.struct(F.isnull("created_at").alias("undated"), "created_at", "website_session_id", F.isnull("user_id").alias("unknown"), "user_id"))
    return orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(first.alias("head")) \
        .select("order_id", "head.created_at", "head.website_session_id", "head.user_id")


def order_sums(stg_items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per order id its lines, revenue, cost and refunds; repeated rows count once.

    A refund belongs to every order that has its line.
    """
    lines = stg_items.where(F.col("order_id").isNotNull()).distinct().groupBy("order_id", "order_item_id") \
        .agg(F.sum("price_usd").alias("price"), F.sum("cogs_usd").alias("cost"))
    refunded = refunds.distinct().groupBy("order_item_id").agg(F.sum(cast_money("refund_amount_usd")).alias("refund"))
    return lines.join(refunded, "order_item_id", "left").groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum("price").alias("revenue_usd"), F.sum("cost").alias("cost_usd"), F.sum("refund").alias("refunds_usd"))


def order_facts(orders: DataFrame, sessions: DataFrame, stg_items: DataFrame, refunds: DataFrame) -> DataFrame:
    """One row per order: its visit, the customer's order number, and what it earned.

    A customer's orders are numbered by time, then id. Orders without a customer
    or time have no number; orders without lines have sums of 0.
    """
    heads = order_heads(orders)
    placed = F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
    numbered = with_running_totals(heads.where(placed), ["user_id"], "created_at", ["created_at", "order_id"],
                                   {"customer_order_number": ("sum", F.lit(1).cast("bigint"))})
    numbered = numbered.unionByName(heads.where(~placed).withColumn("customer_order_number", F.lit(None).cast("bigint")))
    visits = sessions.select("website_session_id", "utm_source", "device_type")
    money = [F.coalesce(c, F.lit(0)).cast(REVENUE_TYPE).alias(c) for c in ("revenue_usd", "cost_usd", "refunds_usd")]
    return (numbered.join(visits, "website_session_id", "left").join(order_sums(stg_items, refunds), "order_id", "left")
            .select("order_id", "created_at", "website_session_id", "user_id", "utm_source", "device_type", "customer_order_number",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), *money)
            .withColumn("net_usd", (F.col("revenue_usd") - F.col("cost_usd") - F.col("refunds_usd")).cast(REVENUE_TYPE)))


def journey_attribution(sessions: DataFrame, orders: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Revenue per order month and traffic source, by first visit, last visit and equal shares.

    An order's journey is all visits of its customer up to its time. No order is
    joined with all those visits: for each source that a customer came from,
    running totals give the number of visits before each order and the last one.
    So an order has one row per source, however often its customer came. Most
    visits are by people who never order; the others are stored once, as several
    steps read them.
    """
    require_checkpoint_root(sessions.sparkSession)
    revenue = stg_items.where(F.col("order_id").isNotNull()).distinct().groupBy("order_id").agg(F.sum("price_usd").alias("revenue"))
    placed = order_heads(orders).where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).join(revenue, "order_id", "left") \
        .select("user_id", "created_at", "order_id", F.coalesce("revenue", F.lit(0)).cast(REVENUE_TYPE).alias("revenue"))
    # A key that is never NULL stands for the source, also for direct traffic.
    source = F.coalesce(F.concat(F.lit("="), F.col("utm_source")), F.lit(""))
    of_buyers = sessions.join(orders, "user_id", "left_semi").select("user_id", source.alias("source"), "created_at", "website_session_id").checkpoint()
    visits = of_buyers.select("user_id", "source", "created_at", F.struct("created_at", "website_session_id").alias("visit"))
    sources = visits.groupBy("user_id", "source").agg(F.min("visit").alias("first"))

    no_visit = F.lit(None).cast(visits.schema["visit"].dataType)
    seen = visits.withColumns({"is_order": F.lit(0), "order_id": F.lit(None).cast("bigint"), "revenue": F.lit(None).cast(REVENUE_TYPE), "first": no_visit})
    asked = placed.join(sources, "user_id").withColumns({"is_order": F.lit(1), "visit": no_visit})
    journeys = with_running_totals(
        seen.unionByName(asked), ["user_id", "source"], "created_at", ["created_at", "is_order"],
        {"visits": ("sum", F.lit(1) - F.col("is_order")), "last": ("max", F.col("visit"))}).where((F.col("is_order") == 1) & (F.col("visits") > 0))

    order = Window.partitionBy("order_id")  # one row per source
    credited = journeys.select(
        month_start("created_at").alias("month"), F.when(F.col("source") != "", F.substring("source", 2, 1 << 30)).alias("utm_source"),
        F.when(F.col("first") == F.min("first").over(order), F.col("revenue")).alias("first"),
        F.when(F.col("last") == F.max("last").over(order), F.col("revenue")).alias("last"),
        (F.col("revenue").cast("double") * F.col("visits") / F.sum("visits").over(order)).alias("linear"))
    return credited.groupBy("month", "utm_source").agg(
        F.count("*").alias("orders"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(REVENUE_TYPE).alias(f"{c}_touch_usd") for c in ("first", "last")],
        F.sum("linear").alias("linear_usd"))


_HEADS_SQL = """heads AS (
  SELECT order_id, created_at, website_session_id, user_id FROM store_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY created_at NULLS LAST, website_session_id, user_id NULLS LAST) = 1),
items AS (SELECT DISTINCT * FROM ({items}) WHERE order_id IS NOT NULL)""".format(items=STG_ORDER_ITEMS_SQL)

ORDER_FACTS_SQL = f"""
WITH {_HEADS_SQL},
numbers AS (SELECT order_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at, order_id) AS n
            FROM heads WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
sums AS (SELECT order_id, COUNT(DISTINCT order_item_id) AS lines, SUM(price_usd) AS revenue, SUM(cogs_usd) AS cost FROM items GROUP BY order_id),
back AS (SELECT l.order_id, SUM(CAST(r.refund_amount_usd AS DECIMAL(10,2))) AS refunds
         FROM (SELECT DISTINCT order_id, order_item_id FROM items) l
         JOIN (SELECT DISTINCT * FROM order_item_refunds) r USING (order_item_id) GROUP BY l.order_id)
SELECT h.order_id, h.created_at, h.website_session_id, h.user_id, s.utm_source, s.device_type, n.n AS customer_order_number,
       CAST(COALESCE(x.lines, 0) AS BIGINT) AS lines, COALESCE(x.revenue, 0) AS revenue_usd, COALESCE(x.cost, 0) AS cost_usd,
       COALESCE(b.refunds, 0) AS refunds_usd, COALESCE(x.revenue, 0) - COALESCE(x.cost, 0) - COALESCE(b.refunds, 0) AS net_usd
FROM heads h LEFT JOIN numbers n USING (order_id) LEFT JOIN sums x USING (order_id) LEFT JOIN back b USING (order_id)
LEFT JOIN website_sessions s ON s.website_session_id = h.website_session_id
"""

JOURNEY_ATTRIBUTION_SQL = f"""
WITH {_HEADS_SQL},
revenue AS (SELECT order_id, SUM(price_usd) AS revenue FROM items GROUP BY order_id),
steps AS (SELECT h.order_id, CAST(date_trunc('month', h.created_at) AS DATE) AS month, COALESCE(r.revenue, 0) AS revenue, s.utm_source,
                 row_number() OVER (PARTITION BY h.order_id ORDER BY s.created_at, s.website_session_id) AS first,
                 row_number() OVER (PARTITION BY h.order_id ORDER BY s.created_at DESC, s.website_session_id DESC) AS last,
                 COUNT(*) OVER (PARTITION BY h.order_id) AS visits
          FROM heads h LEFT JOIN revenue r USING (order_id) JOIN website_sessions s ON s.user_id = h.user_id AND s.created_at <= h.created_at)
SELECT month, utm_source, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders, SUM(CASE WHEN first = 1 THEN revenue ELSE 0 END) AS first_touch_usd,
       SUM(CASE WHEN last = 1 THEN revenue ELSE 0 END) AS last_touch_usd, SUM(CAST(revenue AS DOUBLE) / visits) AS linear_usd
FROM steps GROUP BY month, utm_source
"""
