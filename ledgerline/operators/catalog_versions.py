"""Products as they were: catalogue versions, and the sales of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import REVENUE_TYPE, join_null_safe
from ledgerline.operators.staging import STG_ORDER_ITEMS_SQL, STG_PRODUCTS_SQL


def catalog_versions(stg_products: DataFrame) -> DataFrame:
    """The versions of each product with the time from and to which they apply.

    A row counts once per product and time, with the first of its names. A version
    without a time is the oldest. ``valid_to`` is the start of the next version;
    the latest has none.
    """
    in_order = Window.partitionBy("product_id").orderBy(F.asc_nulls_first("valid_from"))
    return stg_products.groupBy("product_id", F.col("created_at").alias("valid_from")).agg(F.min("product_name").alias("product_name")) \
        .select("product_id", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "product_name",
                (F.row_number().over(in_order) == 1).alias("is_oldest"))


def catalog_history_sales(stg_products: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Lines sold and revenue per catalogue version, each line under the version of its time.

    The oldest version also takes earlier lines. Repeated rows of a line count
    once, and versions without sales stay.
    """
    versions = catalog_versions(stg_products)
    lines = stg_items.where(F.col("created_at").isNotNull()).select("product_id", "created_at", "order_item_id", "price_usd", "order_id", "is_primary_item", "cogs_usd").distinct()
    applies = ((lines["product_id"] == versions["product_id"]) & (F.col("is_oldest") | (F.col("created_at") >= F.col("valid_from")))
               & (F.col("valid_to").isNull() | (F.col("created_at") < F.col("valid_to"))))
    sold = lines.join(versions, applies).groupBy(versions["product_id"], "valid_from", "order_item_id").agg(F.sum("price_usd").alias("revenue")) \
        .groupBy("product_id", "valid_from").agg(F.count("*").alias("lines_sold"), F.sum("revenue").alias("revenue_usd"))
    return join_null_safe(versions, sold, ["product_id", "valid_from"]).select(
        "product_id", "valid_from", "valid_to", "product_name", F.coalesce("lines_sold", F.lit(0)).cast("bigint").alias("lines_sold"),
        F.coalesce("revenue_usd", F.lit(0)).cast(REVENUE_TYPE).alias("revenue_usd"))


CATALOG_HISTORY_SALES_SQL = f"""
WITH v AS (SELECT product_id, created_at AS valid_from, MIN(product_name) AS product_name FROM ({STG_PRODUCTS_SQL}) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS n,
             lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM v),
l AS (SELECT DISTINCT * FROM ({STG_ORDER_ITEMS_SQL}) WHERE created_at IS NOT NULL),
p AS (SELECT l.*, (SELECT MAX(r.n) FROM r WHERE r.product_id = l.product_id AND (r.n = 1 OR r.valid_from <= l.created_at)) AS n FROM l)
SELECT r.product_id, r.valid_from, r.valid_to, r.product_name, CAST(COUNT(DISTINCT p.order_item_id) AS BIGINT) AS lines_sold,
       COALESCE(SUM(p.price_usd), 0) AS revenue_usd
FROM r LEFT JOIN p ON p.product_id = r.product_id AND p.n = r.n GROUP BY ALL
"""
