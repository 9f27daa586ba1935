"""Copies of the store's tables for other uses: clean ones, and ones without personal data."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.pseudonyms import pseudonym
from ledgerline.operators.curation import SOUND, with_outcomes
from ledgerline.plans.replication import fresh_target
from ledgerline.session import require_checkpoint_root
from ledgerline.sources.raw import STORE_TABLES, RawLayer
from ledgerline.sources.sinks import CatalogTarget

PERSONAL_COLUMNS = ["first_name", "last_name", "email"]
URL_COLUMNS = ["http_referer", "pageview_url"]


def curate_store(spark: SparkSession, raw_dir: str, target: CatalogTarget | None = None) -> DataFrame:
    """Clean orders, order lines and refunds that match one another; rows per table and outcome.

    The clean tables have the raw tables' names. Rows with a fault go to tables
    whose names begin with ``quarantine_``, with the fault as ``outcome``. An order
    that is set aside takes its lines and their refunds with it.
    """
    require_checkpoint_root(spark)
    raw, target = RawLayer(spark, raw_dir), target or fresh_target(spark, "curated")
    products = raw.products.select("product_id")
    counts = []

    def curate(name: str, key: str, references: list[tuple[str, DataFrame]]) -> DataFrame:
        judged = with_outcomes(raw.table(name), key, references).checkpoint()
        kept = target.replace(judged.where(F.col("outcome") == SOUND).drop("outcome").distinct(), name)
        target.replace(judged.where(F.col("outcome") != SOUND), f"quarantine_{name}")
        found = dict(map(tuple, judged.groupBy("outcome").count().collect()))  # four rows at most
        found |= {"kept": kept, "repeat": found.pop(SOUND, 0) - kept}
        counts.extend((name, outcome, n) for outcome, n in found.items() if n)
        return target.read(name).select(key)

    orders = curate("store_orders", "order_id", [("primary_product_id", products)])
    lines = curate("order_items", "order_item_id", [("product_id", products), ("order_id", orders)])
    curate("order_item_refunds", "order_item_refund_id", [("order_id", orders), ("order_item_id", lines)])
    return spark.createDataFrame(counts, "table_name string, outcome string, row_count bigint")


def deidentified(df: DataFrame, secret: str) -> DataFrame:
    """``df`` without names and e-mails, with customer keys for ids and URLs without query strings."""
    columns = []
    for name in df.columns:
        if name == "user_id":
            columns.append(pseudonym(name, secret).alias("user_key"))
        elif name in URL_COLUMNS:
            columns.append(F.substring_index(name, "?", 1).alias(name))
        elif name not in PERSONAL_COLUMNS:
            columns.append(F.col(name))
    return df.select(*columns)


def deidentified_copy(spark: SparkSession, raw_dir: str, target: CatalogTarget | None = None, secret: str | None = None) -> DataFrame:
    """Copy the store without personal data; accounts, visits and orders per customer key in the copies.

    The same secret gives the same keys in each run. Without one, a new one is
    drawn and forgotten, so that nobody can trace the keys back.
    """
    raw, target, secret = RawLayer(spark, raw_dir), target or fresh_target(spark, "deidentified"), secret or secrets.token_hex(32)
    for name in STORE_TABLES:
        target.replace(deidentified(raw.table(name), secret), name)
    counted = {"accounts": "users", "visits": "website_sessions", "orders": "store_orders"}
    keys = None
    for table in counted.values():
        rows = target.read(table).where("user_key IS NOT NULL").select("user_key", F.lit(table).alias("held_by"))
        keys = rows if keys is None else keys.unionAll(rows)
    return keys.groupBy("user_key").agg(*[F.count_if(F.col("held_by") == table).alias(name) for name, table in counted.items()])


CURATE_STORE_SQL = """
WITH o AS (SELECT *, COUNT(*) AS n FROM store_orders GROUP BY ALL),
oj AS (SELECT *, CASE WHEN order_id IS NULL THEN 'null_key' WHEN COUNT(*) OVER (PARTITION BY order_id) > 1 THEN 'conflict'
                      WHEN primary_product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'kept' ELSE 'broken_link' END AS outcome FROM o),
ok AS (SELECT order_id FROM oj WHERE outcome = 'kept'),
i AS (SELECT *, COUNT(*) AS n FROM order_items GROUP BY ALL),
ij AS (SELECT *, CASE WHEN order_item_id IS NULL THEN 'null_key' WHEN COUNT(*) OVER (PARTITION BY order_item_id) > 1 THEN 'conflict'
                      WHEN product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) AND order_id IN (FROM ok) THEN 'kept' ELSE 'broken_link' END AS outcome FROM i),
ik AS (SELECT order_item_id FROM ij WHERE outcome = 'kept'),
r AS (SELECT *, COUNT(*) AS n FROM order_item_refunds GROUP BY ALL),
rj AS (SELECT *, CASE WHEN order_item_refund_id IS NULL THEN 'null_key' WHEN COUNT(*) OVER (PARTITION BY order_item_refund_id) > 1 THEN 'conflict'
                      WHEN order_id IN (FROM ok) AND order_item_id IN (FROM ik) THEN 'kept' ELSE 'broken_link' END AS outcome FROM r),
j AS (SELECT 'store_orders' AS table_name, outcome, n FROM oj UNION ALL SELECT 'order_items', outcome, n FROM ij UNION ALL SELECT 'order_item_refunds', outcome, n FROM rj)
SELECT table_name, outcome, CAST(SUM(CASE outcome WHEN 'kept' THEN 1 ELSE n END) AS BIGINT) AS row_count FROM j GROUP BY ALL
UNION ALL
SELECT table_name, 'repeat', CAST(SUM(n - 1) AS BIGINT) FROM j WHERE outcome = 'kept' GROUP BY ALL HAVING SUM(n - 1) > 0
"""

# The counts alone, as the keys depend on the secret.
DEIDENTIFIED_COUNTS_SQL = """
SELECT CAST(SUM(a) AS BIGINT) AS accounts, CAST(SUM(v) AS BIGINT) AS visits, CAST(SUM(o) AS BIGINT) AS orders
FROM (SELECT user_id, 1 AS a, 0 AS v, 0 AS o FROM users UNION ALL SELECT user_id, 0, 1, 0 FROM website_sessions UNION ALL SELECT user_id, 0, 0, 1 FROM store_orders)
WHERE user_id IS NOT NULL GROUP BY user_id
"""
