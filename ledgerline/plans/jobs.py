"""Runnable jobs: each takes a session and the folder of raw tables.

Every job reads the raw store tables from ``raw_dir`` (one Parquet dataset
per table), builds its result as a lazy DataFrame and returns it; the caller
decides whether to show, collect or write it. Jobs that must store something
(the mart, loaded copies) write below ``spark.checkpoint.dir`` and return
what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import quality, sales, staging
from ledgerline.session import require_checkpoint_root
from ledgerline.sources.raw import STORE_TABLES, RawLayer
from ledgerline.sources.sinks import CatalogTarget

DEFAULT_PRODUCT = "Woolly Bear Plush"
DEFAULT_MONTH = "2024-06"


def _raw(spark: SparkSession, raw_dir: str) -> RawLayer:
    return RawLayer(spark, raw_dir)


def staged_views(spark: SparkSession, raw_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(stg_order_items, stg_orders, stg_products)`` over the raw folder."""
    raw = _raw(spark, raw_dir)
    return (staging.stg_order_items(raw.order_items), staging.stg_orders(raw.orders),
            staging.stg_products(raw.products))


def mart(spark: SparkSession, raw_dir: str, ratio: str = "decimal") -> DataFrame:
    """The monthly sales mart as a lazy plan (not stored)."""
    items, orders, products = staged_views(spark, raw_dir)
    return sales.monthly_sales_summary(items, orders, products, ratio)


def stored_mart(spark: SparkSession, raw_dir: str, ratio: str = "decimal") -> DataFrame:
    """Store the mart as the table ``marts.monthly_sales_summary``, replacing the previous one."""
    target = CatalogTarget(spark, "marts", f"{require_checkpoint_root(spark).rstrip('/')}/ledgerline/marts")
    target.replace(sales.aggregate_mart(sales.sales_lines(*staged_views(spark, raw_dir)), ratio),
                   "monthly_sales_summary")
    return target.read("monthly_sales_summary")


# --- the flagship mart and its reports -------------------------------------

def monthly_sales_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the monthly sales mart (replacing any earlier copy) and read it back sorted."""
    return sales.sort_mart(stored_mart(spark, raw_dir))


def sales_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All mart rows, newest month first, then highest revenue."""
    return sales.sales_report(mart(spark, raw_dir))


def sales_report_top(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The first ten rows of the sales report over all months."""
    return sales.sales_report_top(mart(spark, raw_dir), 10)


def approx_monthly_sales_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The mart with HyperLogLog-estimated distinct orders."""
    items, orders, products = staged_views(spark, raw_dir)
    return sales.approx_monthly_sales_summary(items, orders, products)


def spot_order_count(spark: SparkSession, raw_dir: str,
                     product_name: str = DEFAULT_PRODUCT,
                     month_label: str = DEFAULT_MONTH) -> DataFrame:
    """Distinct orders of one product in one month over the raw tables."""
    raw = _raw(spark, raw_dir)
    return sales.spot_order_count(raw.orders, raw.order_items, raw.products,
                                  product_name, month_label)


def filter_product_month(spark: SparkSession, raw_dir: str,
                         product_name: str = DEFAULT_PRODUCT,
                         month_label: str = DEFAULT_MONTH) -> DataFrame:
    """Raw joined lines of one product whose order falls in one month."""
    raw = _raw(spark, raw_dir)
    return sales.raw_product_month_lines(raw.orders, raw.order_items, raw.products,
                                         product_name, month_label)


# --- staging ---------------------------------------------------------------

def stg_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed orders view."""
    return staging.stg_orders(_raw(spark, raw_dir).orders)


def stg_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed order lines view."""
    return staging.stg_order_items(_raw(spark, raw_dir).order_items)


def stg_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed catalogue view."""
    return staging.stg_products(_raw(spark, raw_dir).products)


def filter_null_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw order lines that have their own key."""
    return staging.filter_null_key(_raw(spark, raw_dir).order_items, "order_item_id")


def cast_money(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw line prices beside their exact cents."""
    return staging.cast_money_view(_raw(spark, raw_dir).order_items)


def decode_flag(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw primary flags beside their decoded boolean."""
    return staging.decode_flag_view(_raw(spark, raw_dir).order_items)


def join_items_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged lines paired with their staged orders."""
    items, orders, _ = staged_views(spark, raw_dir)
    return sales.join_items_orders(items, orders)


def join_items_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged lines with their product names."""
    items, _, products = staged_views(spark, raw_dir)
    return sales.join_items_products(items, products)


# --- data checks -----------------------------------------------------------

FRESHNESS_AS_OF = "2026-04-15 00:00:00"


def raw_tables(spark: SparkSession, raw_dir: str, names: list[str] | None = None
               ) -> dict[str, DataFrame]:
    """The raw store tables by dataset name."""
    raw = _raw(spark, raw_dir)
    return {name: raw.table(name) for name in (names or STORE_TABLES)}


def staged_models(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """Staging views and the (unstored) mart, by model name."""
    items, orders, products = staged_views(spark, raw_dir)
    return {"stg_orders": orders, "stg_order_items": items, "stg_products": products,
            "monthly_sales_summary": sales.monthly_sales_summary(items, orders, products)}


def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL counts for every column of the eight raw tables."""
    return quality.check_not_null(raw_tables(spark, raw_dir))


def check_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeated values of each raw table's key column."""
    return quality.check_unique(raw_tables(spark, raw_dir))


def check_suite(spark: SparkSession, raw_dir: str, layer: str = "all") -> DataFrame:
    """The fourteen declared checks on the staging views and the mart."""
    return quality.check_suite(staged_models(spark, raw_dir), layer)


def source_freshness(spark: SparkSession, raw_dir: str,
                     as_of: str = FRESHNESS_AS_OF) -> DataFrame:
    """Freshness of the three manifest tables against ``as_of``."""
    return quality.source_freshness(
        raw_tables(spark, raw_dir, ["store_orders", "order_items", "products"]), as_of)


def table_row_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows in each raw table."""
    return quality.table_row_counts(raw_tables(spark, raw_dir))


def duplicate_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact repeated rows per raw table."""
    return quality.duplicate_rows(raw_tables(spark, raw_dir))


def restated_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders whose key carries more than one version of the row."""
    return quality.restated_orders(_raw(spark, raw_dir).orders)


def orphan_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dangling references per foreign-key link."""
    return quality.orphan_references(raw_tables(spark, raw_dir))


def duplicate_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Accounts sharing one e-mail address."""
    return quality.duplicate_accounts(_raw(spark, raw_dir).users)


def schema_conformance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Manifest columns and types against what staging accepts."""
    return quality.schema_conformance(
        spark, raw_tables(spark, raw_dir, ["store_orders", "order_items", "products"]))


def invalid_order_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw order lines with each rule they break."""
    raw = _raw(spark, raw_dir)
    return quality.invalid_order_lines(raw.order_items, raw.orders, raw.products)


def reconcile_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stored mart against a recomputation from the raw tables."""
    raw = _raw(spark, raw_dir)
    return quality.reconcile_mart(stored_mart(spark, raw_dir), raw.order_items,
                                  raw.orders, raw.products)


def order_total_mismatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders whose total disagrees with their lines."""
    items, orders, _ = staged_views(spark, raw_dir)
    return quality.order_total_mismatch(items, orders)
