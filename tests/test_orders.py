"""Activity, journeys, versions and forecasts on rows that a plain plan would handle badly or wrongly."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import activity, catalog_versions, forecast, orders, staging
from ledgerline.sources.raw import RawLayer
from tests.helpers import assert_same_bag, duck_connect

SESSIONS = "website_session_id long, created_at timestamp_ntz, user_id long, utm_source string"
ITEMS = "order_item_id long, created_at timestamp_ntz, order_id long, product_id long, is_primary_item boolean, price_usd decimal(10,2), cogs_usd decimal(10,2)"
START = dt.datetime(2025, 3, 1)


@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_stretches_do_not_depend_on_partitions(spark, sf001, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        views = RawLayer(spark, sf001).pageviews.repartition(partitions)
        assert_same_bag(activity.sessionize_pageviews(views), duck_connect(sf001), activity.SESSIONIZE_PAGEVIEWS_SQL)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_stretch_ends_after_more_than_the_gap(spark):
    minutes = [0, 30, 60, 90.0001, 200]
    rows = [(i, 1, START + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)] * 2
    views = spark.createDataFrame(rows, "website_pageview_id long, website_session_id long, created_at timestamp_ntz")
    found = activity.sessionize_pageviews(views).orderBy("started_at").collect()
    assert [(r.pageviews, r.duration_seconds) for r in found] == [(3, 3600), (1, 0), (1, 0)]


@pytest.mark.parametrize("gap", [7, 45, 100])
def test_stretches_go_on_past_the_hour(spark, gap):
    minutes = [50, 56, 62, 106, 150, 249, 350, 451]
    rows = [(i, visit, START + dt.timedelta(minutes=m)) for visit in (1, None) for i, m in enumerate(minutes)] * 2 + [(9, 1, None)]
    views = spark.createDataFrame(rows, "website_pageview_id long, website_session_id long, created_at timestamp_ntz")
    found = activity.sessionize_pageviews(views, gap).orderBy("started_at").collect()
    expected = {7: [3, 1, 1, 1, 1, 1], 45: [5, 1, 1, 1], 100: [6, 1, 1]}[gap]
    assert all([r.pageviews for r in found if r.website_session_id == visit] == expected for visit in (1, None))


def test_stretches_take_two_shuffles(spark, sf001):
    found = activity.sessionize_pageviews(RawLayer(spark, sf001).pageviews)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_amounts_of_a_month_agree_for_a_customer_with_most_orders(spark):
    n = 3000
    sessions = spark.createDataFrame([(i, START + dt.timedelta(minutes=7 * i), 1 if i % 3 else i, ["a", "b", None][i % 2 + (i % 5 == 0)]) for i in range(n)], SESSIONS)
    placed = sessions.select((F.col("website_session_id") + 10_000).alias("order_id"), "created_at", "website_session_id", "user_id")
    items = placed.select("order_id", "created_at", F.col("order_id").alias("order_item_id"), F.lit(1).cast("long").alias("product_id"), F.lit(True).alias("is_primary_item"),
                          (F.col("order_id") % 50 + 1).cast("decimal(10,2)").alias("price_usd"), F.lit(1).cast("decimal(10,2)").alias("cogs_usd"))
    found = orders.journey_attribution(sessions, placed, items)
    months = found.groupBy("month").agg(*[F.sum(c).cast("double") for c in ("first_touch_usd", "last_touch_usd", "linear_usd")]).collect()
    assert len(months) == 1 and all(math.isclose(r[1], r[2]) and math.isclose(r[1], r[3]) for r in months)
    revenue = items.agg(F.sum("price_usd")).first()[0]
    assert math.isclose(months[0][1], revenue)
    assert {r.utm_source for r in found.collect()} == {"a", "b", None}


def test_journeys_store_the_visits_they_need(spark, sf001):
    raw = RawLayer(spark, sf001)
    found = orders.journey_attribution(raw.sessions, raw.orders, staging.stg_order_items(raw.order_items))
    assert not [f for f in found.inputFiles() if "website_sessions" in f]


def test_journeys_leave_out_what_has_no_customer_or_time(spark):
    hour = dt.timedelta(hours=1)
    sessions = spark.createDataFrame([(1, START, 7, "a"), (2, START + hour, 7, None), (3, None, 7, "b"), (4, START, None, "a"), (5, START, 8, "a")], SESSIONS)
    placed = spark.createDataFrame([(10, START + 2 * hour, 2, 7)] * 2 + [(11, None, 1, 7), (12, START + hour, 4, None), (13, START - hour, 1, 7), (None, START + hour, 5, 8)],
                                   "order_id long, created_at timestamp_ntz, website_session_id long, user_id long")
    items = spark.createDataFrame([(i, START, order, 1, True, 10, 1) for i, order in enumerate([10, 11, 12, 13, None])], "order_item_id long, created_at timestamp_ntz, order_id long, product_id long, is_primary_item boolean, price_usd long, cogs_usd long")
    found = orders.journey_attribution(sessions, placed, items).collect()
    assert {r.utm_source: (r.orders, r.first_touch_usd, r.last_touch_usd, r.linear_usd) for r in found} == {"a": (1, 10, 0, 5), None: (1, 0, 10, 5)}


def test_restated_orders_give_one_row(spark):
    placed = spark.createDataFrame([(1, START, 5, 7), (1, START - dt.timedelta(hours=2), 6, 7), (2, START - dt.timedelta(hours=1), 5, 7), (3, None, 5, 7), (4, START, 5, None)],
                                   "order_id long, created_at timestamp_ntz, website_session_id long, user_id long")
    sessions = spark.createDataFrame([(6, "s", "d")], "website_session_id long, utm_source string, device_type string")
    refunds = spark.createDataFrame([(1, 10, 0.125), (1, 10, 0.125), (2, 10, 1.0)], "order_item_refund_id long, order_item_id long, refund_amount_usd double")
    items = spark.createDataFrame([(10, START, 1, 1, True, None, None)], ITEMS)
    found = {r.order_id: r for r in orders.order_facts(placed, sessions, items, refunds).collect()}
    assert {i: r.customer_order_number for i, r in found.items()} == {1: 1, 2: 2, 3: None, 4: None}
    assert found[1].utm_source == "s" and float(found[1].refunds_usd) == 1.13 and found[2].lines == 0


def test_a_line_at_the_time_of_change_belongs_to_the_new_version(spark):
    products = spark.createDataFrame([(1, START, "new"), (1, START, "newer"), (1, None, "old")], "product_id long, created_at timestamp_ntz, product_name string")
    times = [START, START - dt.timedelta(microseconds=1), START + dt.timedelta(days=9)]
    items = spark.createDataFrame([(i, t, 1, 1, True, None, None) for i, t in enumerate(times)], ITEMS)
    found = catalog_versions.catalog_history_sales(products, items).collect()
    assert {r.product_name: (r.valid_to, r.lines_sold) for r in found} == {"old": (START, 1), "new": (None, 2)}


@pytest.mark.parametrize("cutoff", [dt.date(2026, 1, 1), dt.date(2025, 10, 1), dt.date(2025, 7, 1)])
def test_forecast_error(spark, sf001, cutoff):
    items = staging.stg_order_items(RawLayer(spark, sf001).order_items)
    found = {(r.product_id, r.month): r.forecast_lines for r in forecast.demand_forecast(items, cutoff).collect()}
    sold = items.select("product_id", F.trunc(F.col("created_at").cast("date"), "month").alias("month"), "order_item_id").distinct()
    sold = {(r.product_id, r.month): r["count"] for r in sold.groupBy("product_id", "month").count().collect()}
    actual = [sold.get(key, 0) for key in found]
    assert len(found) >= 27 and all(math.isfinite(x) and x >= 0 for x in found.values())
    assert sum(abs(x - a) for x, a in zip(found.values(), actual)) <= 0.1 * sum(actual) + sum(math.sqrt(a + 1) for a in actual)


def test_forecast_of_a_young_store(spark):
    rows = [(i, START + dt.timedelta(days=i), 1, 1 + i % 2, True, None, None) for i in range(20)]
    items = spark.createDataFrame(rows, ITEMS)
    found = forecast.demand_forecast(items, dt.date(2025, 4, 1)).collect()
    assert len(found) == 6 and all(abs(r.forecast_lines - 10) < 1e-6 for r in found)
    assert forecast.demand_forecast(items, dt.date(2025, 1, 1)).count() == 0
