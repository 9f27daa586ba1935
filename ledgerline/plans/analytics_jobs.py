"""Runnable analytics jobs over the store's traffic, orders, refunds and staff.

Each job takes a session and the folder of raw tables and returns a lazy
DataFrame; see the operator modules for what each computes and how it is
planned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import (
    activity,
    cashbook,
    catalog_versions,
    customers,
    forecast,
    marketing,
    orders,
    products,
    scoring,
    staff,
    staging,
    traffic,
)
from ledgerline.session import run_folder
from ledgerline.sources.raw import RawLayer


def _raw(spark: SparkSession, raw_dir: str) -> RawLayer:
    return RawLayer(spark, raw_dir)


def session_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One summary row per visit from its page views."""
    return traffic.session_summary(_raw(spark, raw_dir).pageviews)


def landing_page_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Visits and bounce rate per landing page."""
    return traffic.landing_page_performance(_raw(spark, raw_dir).pageviews)


def conversion_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per month, visits reaching each checkout step."""
    raw = _raw(spark, raw_dir)
    return traffic.conversion_funnel(raw.sessions, raw.pageviews)


def billing_page_test(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Conversion of the two billing page versions."""
    raw = _raw(spark, raw_dir)
    return traffic.billing_page_test(raw.pageviews, raw.orders)


def device_repeat_conversion(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Conversion by device and new versus repeat visitor."""
    raw = _raw(spark, raw_dir)
    return traffic.device_repeat_conversion(raw.sessions, raw.orders)


def source_conversion(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per month, source and campaign: visits, conversions, orders."""
    raw = _raw(spark, raw_dir)
    return traffic.source_conversion(raw.sessions, raw.orders)


def daily_traffic(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per day: visits, page views and orders."""
    raw = _raw(spark, raw_dir)
    return traffic.daily_traffic(raw.sessions, raw.pageviews, raw.orders)


def heavy_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten visits with the most distinct page views."""
    return traffic.heavy_sessions(_raw(spark, raw_dir).pageviews, 10)


def approx_monthly_visitors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per month: exact visits and estimated distinct visitors."""
    return traffic.approx_monthly_visitors(_raw(spark, raw_dir).sessions)


def session_duration_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median and 90th percentile visit length per device."""
    raw = _raw(spark, raw_dir)
    return traffic.session_duration_quantiles(raw.sessions, raw.pageviews)


def customer_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer: orders, line revenue, first and last order time."""
    raw = _raw(spark, raw_dir)
    return customers.customer_value(raw.orders, staging.stg_order_items(raw.order_items))


def customer_retention_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First-order cohorts counted in each later month they ordered."""
    return customers.customer_retention_cohorts(_raw(spark, raw_dir).orders)


def monthly_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per month: ordering customers, first-time customers, orders."""
    return customers.monthly_active_customers(_raw(spark, raw_dir).orders)


def source_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order month and traffic source: orders and line revenue."""
    raw = _raw(spark, raw_dir)
    return customers.source_revenue(raw.sessions, raw.orders,
                                    staging.stg_order_items(raw.order_items))


def refund_lag(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per product: days from sale to refund."""
    raw = _raw(spark, raw_dir)
    return products.refund_lag(staging.stg_order_items(raw.order_items), raw.refunds)


def product_refund_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per product: lines sold, lines refunded, refunded share and amount."""
    raw = _raw(spark, raw_dir)
    return products.product_refund_rate(staging.stg_order_items(raw.order_items),
                                        raw.refunds)


def refund_adjusted_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly sales per product name less refunds on the sold lines."""
    raw = _raw(spark, raw_dir)
    return products.refund_adjusted_sales(
        staging.stg_order_items(raw.order_items), staging.stg_orders(raw.orders),
        staging.stg_products(raw.products), raw.refunds)


def product_launch_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per product: launch, first sale, lines sold in the first thirty days."""
    raw = _raw(spark, raw_dir)
    return products.product_launch_sales(raw.products,
                                         staging.stg_order_items(raw.order_items))


def cross_sell_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per primary product, orders also carrying each add-on product."""
    return products.cross_sell_matrix(
        staging.stg_order_items(_raw(spark, raw_dir).order_items))


def employee_reporting_chain(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per staff member: top of the management chain, depth, direct reports."""
    return staff.employee_reporting_chain(_raw(spark, raw_dir).employees)


def session_conversion_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fit a conversion score on arrival-time visit features and score every visit."""
    raw = _raw(spark, raw_dir)
    return scoring.session_conversion_model(raw.sessions, raw.pageviews, raw.orders,
                                            run_folder(spark, "conversion_model"))


def page_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per pair of consecutive pages within a visit, how many visits made that move."""
    return traffic.page_transitions(_raw(spark, raw_dir).pageviews)


def sessionize_pageviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per visit, its stretches of page views with no idle time of over 30 minutes."""
    return activity.sessionize_pageviews(_raw(spark, raw_dir).pageviews)


def order_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One wide row per order: visit, customer's order number, lines, revenue, cost and refunds."""
    raw = _raw(spark, raw_dir)
    return orders.order_facts(raw.orders, raw.sessions, staging.stg_order_items(raw.order_items), raw.refunds)


def journey_attribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per month and traffic source by first visit, last visit and equal shares."""
    raw = _raw(spark, raw_dir)
    return orders.journey_attribution(raw.sessions, raw.orders, staging.stg_order_items(raw.order_items))


def catalog_history_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales per catalogue version of a product, each line under the name valid at its time."""
    raw = _raw(spark, raw_dir)
    return catalog_versions.catalog_history_sales(staging.stg_products(raw.products), staging.stg_order_items(raw.order_items))


def demand_forecast(spark: SparkSession, raw_dir: str, cutoff: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Expected lines sold per product in the three months from the cutoff."""
    return forecast.demand_forecast(staging.stg_order_items(_raw(spark, raw_dir).order_items), cutoff)


def refund_share_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refunds per product name and month of the sale, and their share of the revenue."""
    raw = _raw(spark, raw_dir)
    return products.refund_share_by_month(staging.stg_order_items(raw.order_items), staging.stg_orders(raw.orders),
                                          staging.stg_products(raw.products), raw.refunds)


def cash_ledger(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every sale and refund of the store in time order with a running balance."""
    raw = _raw(spark, raw_dir)
    return cashbook.cash_ledger(staging.stg_order_items(raw.order_items), raw.refunds)


def abandoned_carts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers who left a cart behind and haven't ordered since, for a reminder."""
    raw = _raw(spark, raw_dir)
    return marketing.abandoned_carts(raw.pageviews, raw.sessions, raw.orders, raw.users)


def customer_profiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One wide row per person: first source, visits, orders, profit and scores."""
    raw = _raw(spark, raw_dir)
    return marketing.customer_profiles(raw.users, raw.sessions, raw.orders, staging.stg_order_items(raw.order_items), raw.refunds)
