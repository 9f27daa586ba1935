"""Order of the sales reports, and the values that checks and reconciliation report."""

import datetime as dt
import decimal

import pytest

from ledgerline.functions.expressions import cast_money, cast_timestamp
from ledgerline.operators import quality, sales
from ledgerline.plans import jobs
from tests.helpers import _norm, assert_same_bag, duck_connect, duck_rows

MART = "product_name string, month date, revenue_usd decimal(20,2), order_count long, avg_order_value_usd decimal(38,20)"

RECONCILE_SQL = f"""
WITH s AS (SELECT p.product_name, CAST(date_trunc('month', o.created_at) AS DATE) AS month, SUM(CAST(i.price_usd AS DECIMAL(10,2))) AS revenue,
                  COUNT(DISTINCT i.order_id) AS orders
           FROM order_items i JOIN store_orders o USING (order_id) JOIN products p ON p.product_id = i.product_id GROUP BY 1, 2)
SELECT COALESCE(m.product_name, s.product_name), COALESCE(m.month, s.month), m.revenue_usd, s.revenue, m.order_count, CAST(s.orders AS BIGINT),
       COALESCE(m.revenue_usd IS NOT DISTINCT FROM s.revenue AND m.order_count = s.orders, FALSE)
FROM ({sales.MONTHLY_SALES_SUMMARY_SQL}) m FULL JOIN s ON m.product_name IS NOT DISTINCT FROM s.product_name AND m.month IS NOT DISTINCT FROM s.month
"""


def test_newest_month_then_highest_revenue(spark, sf001):
    jan, feb = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    rows = [("a", jan, 5), ("b", jan, 9), ("c", feb, 1), ("d", feb, None), ("e", None, 3), ("f", feb, 7)]
    mart = spark.createDataFrame([(n, m, None if r is None else decimal.Decimal(r), 1, None) for n, m, r in rows], MART)
    assert [r.product_name for r in sales.sales_report(mart).collect()] == ["e", "d", "f", "c", "b", "a"]
    assert [r.product_name for r in sales.sales_report_top(mart, 3).collect()] == ["e", "d", "f"]
    found = [(_norm(r.month), r.revenue_usd) for r in jobs.sales_report_top(spark, sf001).collect()]
    ordered = duck_rows(duck_connect(sf001), f"SELECT month, revenue_usd FROM ({sales.MONTHLY_SALES_SUMMARY_SQL}) ORDER BY month DESC NULLS FIRST, revenue_usd DESC NULLS FIRST LIMIT 10")
    assert [(m, _norm(r)) for m, r in found] == ordered


def test_every_group_of_the_mart_against_the_raw_tables(spark, sf001):
    assert_same_bag(jobs.reconcile_mart(spark, sf001), duck_connect(sf001), RECONCILE_SQL)


def test_rows_with_repeated_keys(spark):
    keys = spark.createDataFrame([(1,), (1,), (1,), (2,), (3,), (3,), (None,), (None,)], "k long")
    found = {r.table_name: (r.failures, r.rows_involved, r.status) for r in quality.check_unique({"t": keys, "u": keys.where("k = 2")}).collect()}
    assert found == {"t": (2, 5, "fail"), "u": (0, 0, "pass")}


def test_estimated_orders_are_close(spark, sf001):
    exact = {(r.product_name, r.month): r for r in jobs.monthly_sales_summary(spark, sf001).collect()}
    found = jobs.approx_monthly_sales_summary(spark, sf001).collect()
    assert {(r.product_name, r.month) for r in found} == exact.keys()
    for row in found:
        want = exact[row.product_name, row.month]
        assert row.revenue_usd == want.revenue_usd and abs(row[3] - want.order_count) <= 0.1 * want.order_count + 1


def test_casts_of_text_and_of_too_much_money(spark):
    text = spark.createDataFrame([("2025-03-30 02:30:00",)], "t string").select(cast_timestamp("t").alias("t"))
    assert text.schema["t"].dataType.simpleString() == "timestamp_ntz" and text.first().t == dt.datetime(2025, 3, 30, 2, 30)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        spark.createDataFrame([("soon",)], "t string").select(cast_timestamp("t")).collect()
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        spark.createDataFrame([(1e9,)], "m double").select(cast_money("m")).collect()
