"""Runnable loading jobs: scans, loads, replication and model publishing.

Each job takes a session and the folder of raw tables. The raw datasets are
first exposed as external tables of a source namespace (catalog entries
only, no copy), so the jobs exercise the same catalog paths as a run whose
source tables were put there by another tool. Targets are fresh namespaces
whose files live below ``spark.checkpoint.dir``; each job returns what it
wrote, read back from the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.expressions import month_label
from ledgerline.operators import sales, staging
from ledgerline.operators.staging import ORDER_COLUMNS
from ledgerline.plans import models as model_build
from ledgerline.plans import replication
from ledgerline.session import run_folder
from ledgerline.sources.catalog import (
    discover_tables_frame,
    scan_columns as select_columns,
    scan_named as read_named,
    scan_table as read_table,
)
from ledgerline.sources.raw import STORE_TABLES, RawLayer
from ledgerline.sources.sinks import CatalogTarget, fold_identifiers, folded_target
from ledgerline.sources.synced import SyncedTable

WAREHOUSE_DATABASE = "analytics"
WAREHOUSE_SCHEMA = "raw"


def _source_namespace(spark: SparkSession, raw_dir: str, tables=None) -> str:
    return replication.register_raw_namespace(spark, raw_dir, tables)


def scan_columns(spark: SparkSession, raw_dir: str, table: str = "store_orders",
                 columns: list[str] | None = None) -> DataFrame:
    """The listed columns of a source table, in list order, every row kept."""
    return select_columns(RawLayer(spark, raw_dir).table(table), columns or ORDER_COLUMNS)


def scan_table(spark: SparkSession, raw_dir: str,
               table: str = "order_item_refunds") -> DataFrame:
    """A whole source table, read by name from the source namespace."""
    namespace = _source_namespace(spark, raw_dir, [table])
    return read_table(spark, namespace, table)


def scan_named(spark: SparkSession, raw_dir: str, layer: str = "raw",
               name: str = "products") -> DataFrame:
    """Resolve a logical raw source or model name to the namespace holding it."""
    raw_namespace = _source_namespace(spark, raw_dir)
    models = replication.fresh_target(spark, "models")
    if layer != "raw":
        model_build.build_models(spark, raw_namespace, models, "all")
    layers = {"raw": raw_namespace, "staging": models.namespace,
              "marts": models.namespace}
    return read_named(spark, layers, layer, name)


def load_replace(spark: SparkSession, raw_dir: str,
                 source: str = "order_items") -> DataFrame:
    """Replace a target that held another table with ``source``; read it back.

    The target is first loaded with the product catalogue, so the
    replacement has old rows and an old schema to get rid of.
    """
    raw = RawLayer(spark, raw_dir)
    target = replication.fresh_target(spark, "load_replace")
    target.replace(raw.table("products"), source)
    target.replace(raw.table(source), source)
    return target.read(source)


def load_truncate(spark: SparkSession, raw_dir: str, source: str = "products") -> DataFrame:
    """Create the target from ``source``, then empty and reload it; read it back."""
    raw = RawLayer(spark, raw_dir)
    target = replication.fresh_target(spark, "load_truncate")
    target.truncate_load(raw.table(source), source)
    target.truncate_load(raw.table(source), source)
    return target.read(source)


def load_fold_identifiers(spark: SparkSession, raw_dir: str, source: str = "products",
                          database: str = WAREHOUSE_DATABASE,
                          schema: str = WAREHOUSE_SCHEMA) -> DataFrame:
    """Load ``source`` as ``DATABASE.SCHEMA.TABLE`` with upper-case column names."""
    target = replication.warehouse_target(spark, database, schema,
                                          run_folder(spark, "fold_identifiers"))
    table = folded_target(database, schema, source).split(".")[-1]
    target.truncate_load(fold_identifiers(RawLayer(spark, raw_dir).table(source)), table)
    return target.read(table)


def synced_orders(target: CatalogTarget) -> SyncedTable:
    """A copy of the orders table in monthly parts, to be synced with its source."""
    return SyncedTable(target, "store_orders", month_label("created_at"))


def load_row_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows read by each of the eight table loads, as the loader reports them."""
    raw = RawLayer(spark, raw_dir)
    target = replication.fresh_target(spark, "load_row_count")
    return replication.load_tables(spark, raw.table, STORE_TABLES, target)


def materialize_view(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish ``stg_products`` as a view over the raw table and read it."""
    raw_namespace = _source_namespace(spark, raw_dir, ["products"])
    models = replication.fresh_target(spark, "models")
    return model_build.publish_staging_view(spark, raw_namespace, models.namespace,
                                            "stg_products")


def materialize_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the mart as a table over freshly published staging views; read it back."""
    raw_namespace = _source_namespace(spark, raw_dir,
                                      ["store_orders", "order_items", "products"])
    models = replication.fresh_target(spark, "models")
    model_build.build_models(spark, raw_namespace, models, "all")
    return models.read(model_build.MART)


def replicate_manifest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Copy the manifest tables' listed columns into a new namespace; report rows read."""
    raw_namespace = _source_namespace(spark, raw_dir,
                                      ["store_orders", "order_items", "products"])
    target = replication.fresh_target(spark, "manifest")
    return replication.replicate_manifest(
        spark, replication.catalog_reader(spark, raw_namespace), target)


def replicate_schema(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Copy every base table of the source namespace; report rows read per table."""
    raw_namespace = _source_namespace(spark, raw_dir)
    return replication.replicate_schema(spark, raw_namespace,
                                        replication.fresh_target(spark, "schema_copy"))


def replicate_isolated(spark: SparkSession, raw_dir: str,
                       database: str = WAREHOUSE_DATABASE,
                       schema: str = WAREHOUSE_SCHEMA) -> DataFrame:
    """Copy every table to upper-cased warehouse names; one report row per table."""
    raw_namespace = _source_namespace(spark, raw_dir)
    return replication.replicate_isolated(
        spark, raw_namespace, database, schema, run_folder(spark, "warehouse"))


def load_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loaded, attempted and failed tables of an isolated replication."""
    raw_namespace = _source_namespace(spark, raw_dir)
    report = replication.replicate_isolated(
        spark, raw_namespace, WAREHOUSE_DATABASE, WAREHOUSE_SCHEMA,
        run_folder(spark, "warehouse"), strict=False)
    return replication.load_summary(report)


def build_models(spark: SparkSession, raw_dir: str, layer: str = "all") -> DataFrame:
    """Publish staging views and the stored mart; one row per published model."""
    raw_namespace = _source_namespace(spark, raw_dir,
                                      ["store_orders", "order_items", "products"])
    models = replication.fresh_target(spark, "models")
    if layer == "marts":
        model_build.build_models(spark, raw_namespace, models, "staging")
    return model_build.build_models(spark, raw_namespace, models, layer)


def full_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the manifest tables, rebuild the models over them and run the checks."""
    raw_namespace = _source_namespace(spark, raw_dir,
                                      ["store_orders", "order_items", "products"])
    return model_build.full_refresh(
        spark, replication.catalog_reader(spark, raw_namespace),
        replication.fresh_target(spark, "raw_copy"), replication.fresh_target(spark, "models"))


def reconcile_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Copy the source namespace, then compare each target's rows with the report."""
    raw_namespace = _source_namespace(spark, raw_dir)
    return replication.reconcile_row_counts(
        spark, raw_namespace, replication.fresh_target(spark, "schema_copy"))


def discover_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Base tables of a namespace that also holds a view; views are left out."""
    raw_namespace = _source_namespace(spark, raw_dir)
    model_build.publish_staging_view(spark, raw_namespace, raw_namespace, "stg_products")
    return discover_tables_frame(spark, raw_namespace)


# Reference SQL (DuckDB dialect, raw tables as views under their dataset
# names) stating what each loading job returns, used by the tests.
_ALL_TABLES = STORE_TABLES
_MANIFEST_TABLES = ["store_orders", "order_items", "products"]


def _counts_sql(tables: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}"
        for t in tables)


SCAN_COLUMNS_SQL = f"SELECT {', '.join(ORDER_COLUMNS)} FROM store_orders"
SCAN_TABLE_SQL = "SELECT * FROM order_item_refunds"
SCAN_NAMED_SQL = "SELECT * FROM products"
LOAD_REPLACE_SQL = "SELECT * FROM order_items"
LOAD_TRUNCATE_SQL = "SELECT * FROM products"
LOAD_FOLD_IDENTIFIERS_SQL = """
SELECT product_id AS PRODUCT_ID, created_at AS CREATED_AT, product_name AS PRODUCT_NAME,
       description AS DESCRIPTION
FROM products"""
LOAD_ROW_COUNT_SQL = _counts_sql(_ALL_TABLES)
REPLICATE_MANIFEST_SQL = _counts_sql(_MANIFEST_TABLES)
REPLICATE_SCHEMA_SQL = _counts_sql(_ALL_TABLES)
REPLICATE_ISOLATED_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, "
    f"'{WAREHOUSE_DATABASE.upper()}.{WAREHOUSE_SCHEMA.upper()}.{t.upper()}' AS target, "
    f"'loaded' AS status, CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"CAST(NULL AS VARCHAR) AS error FROM {t}" for t in _ALL_TABLES)
LOAD_SUMMARY_SQL = f"""
SELECT CAST({len(_ALL_TABLES)} AS BIGINT) AS succeeded, CAST({len(_ALL_TABLES)} AS BIGINT) AS total,
       CAST(0 AS BIGINT) AS failed, TRUE AS all_loaded"""
RECONCILE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS reported_rows, "
    f"CAST(COUNT(*) AS BIGINT) AS target_rows, TRUE AS matches FROM {t}"
    for t in _ALL_TABLES)
DISCOVER_TABLES_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name" for t in _ALL_TABLES)
BUILD_MODELS_SQL = " UNION ALL ".join(
    f"SELECT '{model}' AS model, '{kind}' AS kind, CAST(COUNT(*) AS BIGINT) AS row_count "
    f"FROM ({sql})" for model, kind, sql in [
        ("stg_orders", "view", staging.STG_ORDERS_SQL),
        ("stg_order_items", "view", staging.STG_ORDER_ITEMS_SQL),
        ("stg_products", "view", staging.STG_PRODUCTS_SQL),
        ("monthly_sales_summary", "table", sales.MONTHLY_SALES_SUMMARY_SQL)])
