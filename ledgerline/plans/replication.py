"""Replicating tables between namespaces, with per-table load reports.

Three loaders share one shape: pick the tables, read each one as a
distributed scan, write it to the target with a single Spark job, and note
how many rows that job read (``DataFrame.observe`` on the write itself, so
the target is never counted again).

* :func:`replicate_manifest` copies a fixed list of tables and columns,
  replacing each target, and stops at the first failure.
* :func:`replicate_schema` copies every base table a namespace holds,
  replacing each target, and stops at the first failure.
* :func:`replicate_isolated` copies every base table under upper-cased
  names by empty-and-reload, records each failure and carries on, and fails
  the run afterwards if any table failed.

The reports are tiny (one row per table), so they are assembled on the
driver; the rows themselves never pass through it.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.quality import require_conformance, schema_conformance
from ledgerline.operators.staging import (
    ORDER_COLUMNS,
    ORDER_ITEM_COLUMNS,
    PRODUCT_COLUMNS,
)
from ledgerline.session import run_folder
from ledgerline.sources.catalog import (
    create_namespace,
    discover_tables,
    qualified,
    register_parquet_table,
    scan_columns,
)
from ledgerline.sources.origins import Source, as_source
from ledgerline.sources.raw import STORE_TABLES, table_path
from ledgerline.sources.sinks import CatalogTarget, Target, fold_identifiers, folded_target

log = logging.getLogger(__name__)

# The manifest load: source table and the columns it copies, in load order.
MANIFEST = [
    ("store_orders", ORDER_COLUMNS),
    ("order_items", ORDER_ITEM_COLUMNS),
    ("products", PRODUCT_COLUMNS),
]

LOAD_REPORT_SCHEMA = "table_name string, row_count bigint"
ISOLATED_REPORT_SCHEMA = ("table_name string, target string, status string, "
                          "row_count bigint, error string")


class ReplicationFailed(RuntimeError):
    """Raised after an isolated replication in which some table failed.

    ``report`` holds the per-table report rows, failures included.
    """

    def __init__(self, message: str, report: list[tuple]):
        super().__init__(message)
        self.report = report


def fresh_namespace_name(purpose: str) -> str:
    """A namespace name no earlier run used."""
    return f"ll_{purpose}_{uuid.uuid4().hex[:10]}"


def fresh_target(spark: SparkSession, purpose: str) -> CatalogTarget:
    """A new, empty catalog namespace whose files live below the checkpoint root."""
    target = CatalogTarget(spark, fresh_namespace_name(purpose), run_folder(spark, purpose))
    target.ensure()
    return target


def register_raw_namespace(spark: SparkSession, raw_dir: str,
                           tables: list[str] | None = None,
                           namespace: str | None = None) -> str:
    """Expose the raw Parquet datasets as external tables of one namespace.

    Only catalog entries are created; the files stay where they are and are
    never written. Returns the namespace name.
    """
    namespace = namespace or fresh_namespace_name("raw")
    create_namespace(spark, namespace, run_folder(spark, namespace))
    for table in tables or STORE_TABLES:
        register_parquet_table(spark, namespace, table, table_path(raw_dir, table))
    return namespace


def catalog_reader(spark: SparkSession, namespace: str) -> Callable[[str], DataFrame]:
    """``table -> DataFrame`` over one catalog namespace."""
    return lambda table: spark.table(qualified(namespace, table))


def load_report(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """``(table_name, row_count)`` rows as a DataFrame."""
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


def load_tables(spark: SparkSession, read: Callable[[str], DataFrame],
                tables: list[str], target: Target,
                columns: dict[str, list[str]] | None = None) -> DataFrame:
    """Replace each target with its source, in order; stop at the first failure.

    ``columns`` optionally limits a table to listed columns (in list order).
    A failure raises at once: tables loaded before it stay loaded, later
    ones are not touched.
    """
    rows = []
    for table in tables:
        source = read(table)
        if columns and table in columns:
            source = scan_columns(source, columns[table])
        rows.append((table, target.replace(source, table)))
    return load_report(spark, rows)


def replicate_manifest(spark: SparkSession, read: Callable[[str], DataFrame],
                       target: Target, manifest=None) -> DataFrame:
    """Copy the manifest tables' listed columns, replacing each target.

    The standard manifest's schemas are checked first: a missing column or a
    wrong type in any table stops the run before the first write.
    """
    if manifest is None:
        manifest = MANIFEST
        require_conformance(schema_conformance(spark, {t: read(t) for t, _ in manifest}))
    target.ensure()
    return load_tables(spark, read, [t for t, _ in manifest], target, dict(manifest))


def replicate_schema(spark: SparkSession, source: str | Source, target: Target) -> DataFrame:
    """Copy every base table of ``source`` whole, replacing each target.

    ``source`` is a catalog namespace or anything that lists and reads tables,
    such as a database.
    """
    source = as_source(spark, source)
    target.ensure()
    return load_tables(spark, source.read, source.tables(), target)


def warehouse_target(spark: SparkSession, database: str, schema: str,
                     location: str) -> CatalogTarget:
    """The catalog namespace standing for ``DATABASE.SCHEMA`` (upper-cased).

    Spark's session catalog has one namespace level, so the two parts are
    joined with a double underscore.
    """
    return CatalogTarget(spark, f"{database.upper()}__{schema.upper()}", location)


def replicate_isolated(spark: SparkSession, source: str | Source, database: str,
                       schema: str, location: str, strict: bool = True,
                       parallel: int = 4, target: Target | None = None) -> DataFrame:
    """Copy every base table to ``DATABASE.SCHEMA.TABLE`` by empty-and-reload.

    Table and column names are upper-cased. A failing table is recorded
    (status ``failed``, its error) and the others still load; up to
    ``parallel`` tables are copied at once, each as its own Spark job. With
    ``strict`` the run raises :class:`ReplicationFailed` afterwards if any
    table failed; otherwise the report is returned either way. ``target`` puts
    the copies elsewhere than in the catalog, such as in a database. ``source`` is
    as for :func:`replicate_schema`.
    """
    source = as_source(spark, source)
    target = target or warehouse_target(spark, database, schema, location)
    target.ensure()

    def copy(table: str) -> tuple:
        name = folded_target(database, schema, table)
        try:
            rows = target.truncate_load(fold_identifiers(source.read(table)), table.upper())
            return (table, name, "loaded", rows, None)
        except Exception as exc:
            return (table, name, "failed", None, f"{type(exc).__name__}: {exc}")

    tables = source.tables()
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        report = list(pool.map(copy, tables))
    failed = [r[0] for r in report if r[2] == "failed"]
    if strict and failed:
        raise ReplicationFailed(f"{len(failed)} of {len(report)} tables failed: {failed}",
                                report)
    return spark.createDataFrame(report, ISOLATED_REPORT_SCHEMA)


def load_summary(report: DataFrame) -> DataFrame:
    """Tables loaded out of tables attempted, and whether all loaded."""
    failed = F.count_if(F.col("status") == "failed")
    return report.agg(
        F.count_if(F.col("status") == "loaded").cast("bigint").alias("succeeded"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
        failed.cast("bigint").alias("failed"),
        (failed == 0).alias("all_loaded"),
    )


def target_row_counts(spark: SparkSession, target: Target,
                      tables: list[str]) -> DataFrame:
    """``(table_name, target_rows)`` per table; NULL where the target is absent.

    The per-table counts are planned as one union, so Spark runs them as a
    single job with one small aggregate per table.
    """
    frames = []
    for table in tables:
        if target.exists(table):
            counted = target.read(table).agg(F.count(F.lit(1)).alias("target_rows"))
        else:
            counted = spark.range(1).select(F.lit(None).cast("bigint").alias("target_rows"))
        frames.append(counted.select(F.lit(table).alias("table_name"), "target_rows"))
    if not frames:
        return spark.createDataFrame([], "table_name string, target_rows bigint")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def reconcile_row_counts(spark: SparkSession, source_namespace: str,
                         target: Target) -> DataFrame:
    """Copy the namespace, then confirm each table's target count against the report."""
    tables = discover_tables(spark, source_namespace)
    target.ensure()
    read = catalog_reader(spark, source_namespace)
    loaded = []
    for table in tables:
        # the copy stops at the first failure; the tables after it are
        # reported as not loaded rather than hiding the ones that were
        try:
            loaded.append((table, target.replace(read(table), table)))
        except Exception:
            log.exception("copying %s failed; the tables after it are not copied", table)
            break
    report = load_report(spark, loaded)
    discovered = spark.createDataFrame([(t,) for t in tables], "table_name string")
    counts = target_row_counts(spark, target, tables)
    return (discovered
            .join(report.withColumnRenamed("row_count", "reported_rows"), "table_name", "left")
            .join(counts, "table_name", "left")
            .select("table_name", "reported_rows", "target_rows",
                    (F.col("reported_rows").isNotNull() & F.col("target_rows").isNotNull()
                     & (F.col("reported_rows") == F.col("target_rows"))).alias("matches")))
