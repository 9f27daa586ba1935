"""Tables in the Spark catalog: registering raw snapshots, discovery, reads.

A *namespace* is a catalog database. Raw snapshots are registered there as
external Parquet tables over their files, so that discovery and reads by
name work the same way whether the tables were loaded by this library or
placed by another tool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def quote(identifier: str) -> str:
    """Backtick-quote one identifier part for Spark SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def qualified(namespace: str, table: str) -> str:
    """``namespace.table`` with both parts quoted."""
    return f"{quote(namespace)}.{quote(table)}"


def create_namespace(spark: SparkSession, namespace: str,
                     location: str | None = None) -> None:
    """Create the namespace if absent, so a first load into it succeeds."""
    sql = f"CREATE DATABASE IF NOT EXISTS {quote(namespace)}"
    if location:
        sql += f" LOCATION '{location}'"
    spark.sql(sql)


def register_parquet_table(spark: SparkSession, namespace: str, table: str,
                           path: str) -> None:
    """Register Parquet files at ``path`` as an external table (replacing any entry)."""
    name = qualified(namespace, table)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(f"{namespace}.{table}", path=path, source="parquet")


def discover_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Base tables of a namespace, sorted; views and temporary views are left out.

    Only catalog metadata is read here: the list is tiny whatever the data
    size, so it is fine for it to live on the driver.
    """
    if not spark.catalog.databaseExists(namespace):
        return []
    names = [
        t.name for t in spark.catalog.listTables(namespace)
        if not t.isTemporary and (t.tableType or "").upper() not in ("VIEW", "TEMPORARY")
        and (t.namespace is None or list(t.namespace)[-1:] == [namespace]
             or t.database == namespace)
    ]
    return sorted(names)


def discover_tables_frame(spark: SparkSession, namespace: str) -> DataFrame:
    """:func:`discover_tables` as a one-column DataFrame."""
    schema = StructType([StructField("table_name", StringType(), False)])
    return spark.createDataFrame([(n,) for n in discover_tables(spark, namespace)], schema)


def scan_table(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """Every row and column of a catalog table, unchanged."""
    return spark.table(qualified(namespace, table))


def scan_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Only the listed columns, in list order; an absent column is an error.

    Projection happens before any action, so only these columns are read
    from Parquet (or selected in the JDBC query).
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in source: {missing}")
    return df.select(*[F.col(quote(c)) for c in columns])


def scan_named(spark: SparkSession, layers: dict[str, str], layer: str,
               name: str) -> DataFrame:
    """Resolve a logical table by layer and name, then read it.

    ``layers`` maps a logical layer (``raw``, ``staging``, ``marts`` ...) to
    the catalog namespace that physically holds it; a layer mapped to ``""``
    means temporary views. An unknown layer or name is an error.
    """
    if layer not in layers:
        raise KeyError(f"unknown layer {layer!r}")
    namespace = layers[layer]
    if namespace:
        if not spark.catalog.tableExists(f"{namespace}.{name}"):
            raise KeyError(f"no table {name!r} in layer {layer!r}")
        return spark.table(qualified(namespace, name))
    if not spark.catalog.tableExists(name):
        raise KeyError(f"no view {name!r} in layer {layer!r}")
    return spark.table(quote(name))
