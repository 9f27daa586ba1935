"""Staging layer: typed, key-filtered views over the raw store tables.

Staging casts and filters; it does not deduplicate, join or rename, so a
repeated raw row stays repeated and the data checks can report it. Each
function is a narrow ``DataFrame -> DataFrame`` transformation (a filter and
a projection), so Spark fuses it into the scan stage of whatever reads it and
pushes the key filter into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expressions import (
    cast_money,
    cast_timestamp,
    decode_flag,
)

ORDER_COLUMNS = ["order_id", "created_at", "website_session_id", "user_id",
                 "primary_product_id", "items_purchased", "price_usd", "cogs_usd"]
ORDER_ITEM_COLUMNS = ["order_item_id", "created_at", "order_id", "product_id",
                      "is_primary_item", "price_usd", "cogs_usd"]
PRODUCT_COLUMNS = ["product_id", "created_at", "product_name", "description"]


def filter_null_key(df: DataFrame, key: str) -> DataFrame:
    """Rows whose own key is present; duplicates and NULL foreign keys stay."""
    return df.where(F.col(key).isNotNull())


def stg_orders(orders: DataFrame) -> DataFrame:
    """Typed orders: money in cents, zone-less time, rows without an id dropped."""
    return filter_null_key(orders, "order_id").select(
        F.col("order_id").cast("bigint").alias("order_id"),
        cast_timestamp("created_at").alias("created_at"),
        F.col("website_session_id").cast("bigint").alias("website_session_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("primary_product_id").cast("bigint").alias("primary_product_id"),
        F.col("items_purchased").cast("bigint").alias("items_purchased"),
        cast_money("price_usd").alias("price_usd"),
        cast_money("cogs_usd").alias("cogs_usd"),
    )


def stg_order_items(items: DataFrame) -> DataFrame:
    """Typed order lines: money in cents, decoded primary flag, keyless rows dropped."""
    return filter_null_key(items, "order_item_id").select(
        F.col("order_item_id").cast("bigint").alias("order_item_id"),
        cast_timestamp("created_at").alias("created_at"),
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("product_id").cast("bigint").alias("product_id"),
        decode_flag("is_primary_item").alias("is_primary_item"),
        cast_money("price_usd").alias("price_usd"),
        cast_money("cogs_usd").alias("cogs_usd"),
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Typed catalogue; names are kept byte for byte (no trim, case or Unicode folding)."""
    return filter_null_key(products, "product_id").select(
        F.col("product_id").cast("bigint").alias("product_id"),
        cast_timestamp("created_at").alias("created_at"),
        F.col("product_name").cast("string").alias("product_name"),
        F.col("description").cast("string").alias("description"),
    )


def cast_money_view(items: DataFrame) -> DataFrame:
    """Every raw line with its floating price beside the exact cents staging keeps."""
    return items.select(
        F.col("order_item_id"),
        F.col("price_usd").alias("price_usd_raw"),
        cast_money("price_usd").alias("price_usd"),
    )


def decode_flag_view(items: DataFrame) -> DataFrame:
    """Every raw line with its integer primary flag beside the decoded boolean."""
    return items.select(
        F.col("order_item_id"),
        F.col("is_primary_item").alias("is_primary_item_raw"),
        decode_flag("is_primary_item").alias("is_primary_item"),
    )


# Reference SQL (DuckDB dialect) stating what each staging view returns, used
# by the tests to check the DataFrame versions. DuckDB casts a double to a
# decimal from its binary value, so it goes through the shortest decimal
# text first, which is how staging reads a floating amount.
def _money_sql(column: str) -> str:
    return f"CAST(CAST({column} AS VARCHAR) AS DECIMAL(10,2))"


STG_ORDERS_SQL = f"""
SELECT order_id, created_at, website_session_id, user_id, primary_product_id,
       items_purchased, {_money_sql('price_usd')} AS price_usd,
       {_money_sql('cogs_usd')} AS cogs_usd
FROM store_orders WHERE order_id IS NOT NULL
"""

STG_ORDER_ITEMS_SQL = f"""
SELECT order_item_id, created_at, order_id, product_id,
       CASE WHEN is_primary_item = 1 THEN TRUE WHEN is_primary_item = 0 THEN FALSE END
         AS is_primary_item,
       {_money_sql('price_usd')} AS price_usd, {_money_sql('cogs_usd')} AS cogs_usd
FROM order_items WHERE order_item_id IS NOT NULL
"""

STG_PRODUCTS_SQL = """
SELECT product_id, created_at, product_name, description
FROM products WHERE product_id IS NOT NULL
"""

FILTER_NULL_KEY_SQL = "SELECT * FROM order_items WHERE order_item_id IS NOT NULL"

CAST_MONEY_SQL = f"""
SELECT order_item_id, price_usd AS price_usd_raw, {_money_sql('price_usd')} AS price_usd
FROM order_items
"""

DECODE_FLAG_SQL = """
SELECT order_item_id, is_primary_item AS is_primary_item_raw,
       CASE WHEN is_primary_item = 1 THEN TRUE WHEN is_primary_item = 0 THEN FALSE END
         AS is_primary_item
FROM order_items
"""


# Spark SQL bodies of the staging models, for publishing them as catalog
# views. A view stores this text and re-resolves ``{source}`` each time it is
# read, so it always shows the raw table's current rows. The expressions are
# the ones the DataFrame functions above build.
STAGING_VIEW_SQL = {
    "stg_orders": """
SELECT CAST(order_id AS BIGINT) AS order_id,
       CAST(created_at AS TIMESTAMP_NTZ) AS created_at,
       CAST(website_session_id AS BIGINT) AS website_session_id,
       CAST(user_id AS BIGINT) AS user_id,
       CAST(primary_product_id AS BIGINT) AS primary_product_id,
       CAST(items_purchased AS BIGINT) AS items_purchased,
       CAST(price_usd AS DECIMAL(10,2)) AS price_usd,
       CAST(cogs_usd AS DECIMAL(10,2)) AS cogs_usd
FROM {source} WHERE order_id IS NOT NULL""",
    "stg_order_items": """
SELECT CAST(order_item_id AS BIGINT) AS order_item_id,
       CAST(created_at AS TIMESTAMP_NTZ) AS created_at,
       CAST(order_id AS BIGINT) AS order_id,
       CAST(product_id AS BIGINT) AS product_id,
       CASE WHEN CAST(is_primary_item AS BIGINT) = 1 THEN TRUE
            WHEN CAST(is_primary_item AS BIGINT) = 0 THEN FALSE END AS is_primary_item,
       CAST(price_usd AS DECIMAL(10,2)) AS price_usd,
       CAST(cogs_usd AS DECIMAL(10,2)) AS cogs_usd
FROM {source} WHERE order_item_id IS NOT NULL""",
    "stg_products": """
SELECT CAST(product_id AS BIGINT) AS product_id,
       CAST(created_at AS TIMESTAMP_NTZ) AS created_at,
       CAST(product_name AS STRING) AS product_name,
       CAST(description AS STRING) AS description
FROM {source} WHERE product_id IS NOT NULL""",
}

# Raw table each staging model reads.
STAGING_SOURCES = {"stg_orders": "store_orders", "stg_order_items": "order_items",
                   "stg_products": "products"}
