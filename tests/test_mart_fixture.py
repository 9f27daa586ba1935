"""The mart and staging on a hand-built edge case table set.

Columns the mart must not use carry misleading values (an order total of
999, line times in another year), so reading the wrong column fails.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import sales, staging


def _ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def _tables(spark):
    # made up for the test: a tiny store covering each edge of the staging and mart rules
    products = spark.createDataFrame(
        [(1, "Fruit"), (2, "Cheese"), (3, "Fruit"), (4, None), (5, "Tea"), (5, "Tea"),
         (6, "Unsold"), (None, "Ghost")], "product_id bigint, product_name string") \
        .select("product_id", F.lit(None).cast("timestamp_ntz").alias("created_at"),
                "product_name", F.lit("").alias("description"))
    orders = spark.createDataFrame(
        [(1, _ts("2024-01-01 00:00:00")), (2, _ts("2024-01-31 23:59:59.999999")),
         (3, _ts("2024-02-29 12:00:00")), (4, None), (5, _ts("2024-03-01 00:00:00")),
         (None, _ts("2024-01-15 00:00:00"))], "order_id bigint, created_at timestamp_ntz") \
        .select("order_id", "created_at", F.lit(1).cast("bigint").alias("website_session_id"),
                F.lit(1).cast("bigint").alias("user_id"),
                F.lit(1).cast("bigint").alias("primary_product_id"),
                F.lit(1).cast("bigint").alias("items_purchased"),
                F.lit(999.0).alias("price_usd"), F.lit(999.0).alias("cogs_usd"))
    lines = [(1, 1, 1, 1, 10.0), (2, 1, 3, 0, 5.5), (2, 1, 3, 0, 5.5), (3, 2, 1, 1, 20.125),
             (4, 2, 2, 2, 30.0), (5, 3, 2, None, None), (6, 3, 5, 1, 7.0), (7, 4, 1, 1, 9.99),
             (8, 3, 4, 0, 4.0), (9, 99, 1, 1, 50.0), (10, 1, 99, 0, 50.0),
             (11, None, None, 0, 50.0), (None, 1, 1, 0, 100.0)]
    items = spark.createDataFrame(
        lines, "order_item_id bigint, order_id bigint, product_id bigint, "
               "is_primary_item bigint, price_usd double") \
        .select("order_item_id", F.lit(_ts("1999-06-01 00:00:00")).alias("created_at"),
                "order_id", "product_id", "is_primary_item", "price_usd",
                F.lit(0.0).alias("cogs_usd"))
    return orders, items, products


def test_staging_counts_and_flags(spark):
    orders, items, products = _tables(spark)
    assert staging.stg_orders(orders).count() == 5
    staged = staging.stg_order_items(items)
    assert staged.count() == 12
    assert staging.stg_products(products).count() == 7
    flags = {r[0]: r[1] for r in staged.groupBy("is_primary_item").count().collect()}
    assert flags == {True: 5, False: 5, None: 2}


def test_mart_on_edge_cases(spark):
    orders, items, products = _tables(spark)
    mart = sales.monthly_sales_summary_from_raw(orders, items, products)
    assert mart.columns == sales.MART_COLUMNS
    got = [(r.product_name, r.month, r.revenue_usd, r.order_count,
            None if r.avg_order_value_usd is None else r.avg_order_value_usd.normalize())
           for r in mart.collect()]
    d = dt.date
    assert got == [
        ("Cheese", d(2024, 1, 1), Decimal("30.00"), 1, Decimal("30")),
        ("Fruit", d(2024, 1, 1), Decimal("41.13"), 2, Decimal("20.565")),
        ("Cheese", d(2024, 2, 1), None, 1, None),
        ("Tea", d(2024, 2, 1), Decimal("14.00"), 1, Decimal("14")),
        (None, d(2024, 2, 1), Decimal("4.00"), 1, Decimal("4")),
        ("Fruit", None, Decimal("9.99"), 1, Decimal("9.99")),
    ]
    assert dict(mart.dtypes)["avg_order_value_usd"] == "decimal(38,20)"
    assert dict(mart.dtypes)["revenue_usd"] == "decimal(20,2)"


def test_check_suite_on_edge_cases(spark):
    from ledgerline.operators import quality

    orders, items, products = _tables(spark)
    stg_items, stg_orders = staging.stg_order_items(items), staging.stg_orders(orders)
    stg_products = staging.stg_products(products)
    models = {"stg_orders": stg_orders, "stg_order_items": stg_items,
              "stg_products": stg_products,
              "monthly_sales_summary": sales.monthly_sales_summary(stg_items, stg_orders,
                                                                   stg_products)}
    got = {(r.model, r.column_name, r.check_name): (r.failures, r.status)
           for r in quality.check_suite(models).collect()}
    failing = {k: v[0] for k, v in got.items() if v[0]}
    assert len(got) == 14
    assert failing == {
        ("stg_order_items", "order_item_id", "unique"): 1,
        ("stg_order_items", "order_id", "not_null"): 1,
        ("stg_order_items", "product_id", "not_null"): 1,
        ("stg_products", "product_id", "unique"): 1,
        ("stg_products", "product_name", "not_null"): 1,
        ("monthly_sales_summary", "product_name", "not_null"): 1,
        ("monthly_sales_summary", "month", "not_null"): 1,
        ("monthly_sales_summary", "revenue_usd", "not_null"): 1,
        ("monthly_sales_summary", "avg_order_value_usd", "not_null"): 1,
    }
    assert all(status == ("fail" if n else "pass") for n, status in got.values())
    staging_only = quality.check_suite(models, "staging").collect()
    assert {r.model for r in staging_only} == {"stg_orders", "stg_order_items", "stg_products"}


def test_freshness_boundaries(spark):
    from ledgerline.operators import quality

    def table(*times):
        return spark.createDataFrame([(_ts(t),) for t in times], "created_at timestamp_ntz")

    tables = {"exactly_7_days": table("2024-01-01 00:00:00"),
              "just_over_7": table("2023-12-31 23:59:59"),
              "exactly_30_days": table("2023-12-09 00:00:00"),
              "just_over_30": table("2023-12-08 23:59:59"),
              "future": table("2024-02-01 00:00:00"),
              "only_nulls": table(None),
              "empty": spark.createDataFrame([], "created_at timestamp_ntz")}
    got = {r[0]: r for r in quality.source_freshness(tables, "2024-01-08 00:00:00").collect()}
    status = {name: row["status"] for name, row in got.items()}
    assert status == {"exactly_7_days": "pass", "just_over_7": "warn",
                      "exactly_30_days": "warn", "just_over_30": "error", "future": "pass",
                      "only_nulls": "error", "empty": "error"}
