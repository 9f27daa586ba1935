"""The store's sales and refunds as one ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expressions import MONEY_TYPE, REVENUE_TYPE, cast_money
from ledgerline.operators.running import with_overall_totals
from ledgerline.operators.staging import STG_ORDER_ITEMS_SQL


def cash_ledger(stg_items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Every sale and refund with the balance after it.

    Movements go by time, those without one first; at equal times sales come
    before refunds. Repeated rows count once and rows without an amount don't
    count. The balance runs over the whole store, so it is totalled by ranges of
    the order rather than in one window.
    """
    sales = stg_items.distinct().select(
        F.col("created_at").alias("booked_at"), F.lit("sale").alias("kind"), F.col("order_item_id").alias("id"), "order_id",
        F.col("price_usd").alias("amount_usd"))
    returned = refunds.distinct().select(
        F.col("created_at").alias("booked_at"), F.lit("refund").alias("kind"), F.col("order_item_refund_id").alias("id"), "order_id",
        (-cast_money("refund_amount_usd")).cast(MONEY_TYPE).alias("amount_usd"))
    movements = sales.unionByName(returned).where(F.col("amount_usd").isNotNull())
    order = ["booked_at", F.col("kind").desc(), "id", "amount_usd", "order_id"]
    return with_overall_totals(movements, order, {"balance_usd": F.col("amount_usd")}) \
        .withColumn("balance_usd", F.col("balance_usd").cast(REVENUE_TYPE))


CASH_LEDGER_SQL = f"""
WITH m AS (
  SELECT created_at AS booked_at, 'sale' AS kind, order_item_id AS id, order_id, price_usd AS amount_usd
  FROM (SELECT DISTINCT * FROM ({STG_ORDER_ITEMS_SQL})) WHERE price_usd IS NOT NULL
  UNION ALL
  SELECT created_at, 'refund', order_item_refund_id, order_id, -CAST(CAST(refund_amount_usd AS VARCHAR) AS DECIMAL(10,2))
  FROM (SELECT DISTINCT * FROM order_item_refunds) WHERE refund_amount_usd IS NOT NULL)
SELECT *, SUM(amount_usd) OVER (ORDER BY booked_at NULLS FIRST, kind DESC, id, amount_usd, order_id NULLS FIRST ROWS UNBOUNDED PRECEDING) AS balance_usd
FROM m
"""
