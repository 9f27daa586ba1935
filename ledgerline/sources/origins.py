"""Where replication reads from: a catalog namespace or a database.

A source lists its base tables with ``tables()`` and reads one whole with
``read(table)``. Anything with these two methods can be replicated.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerline.sources.catalog import discover_tables, quote, scan_table
from ledgerline.sources.sinks import JdbcTarget


class Source(Protocol):
    def tables(self) -> list[str]: ...

    def read(self, table: str) -> DataFrame: ...


@dataclass
class CatalogSource:
    """The base tables of a namespace of the Spark catalog."""

    spark: SparkSession
    namespace: str

    def tables(self) -> list[str]:
        return discover_tables(self.spark, self.namespace)

    def read(self, table: str) -> DataFrame:
        return scan_table(self.spark, self.namespace, table)


@dataclass
class DatabaseSource:
    """The base tables of a JDBC database, each read in ranges of a key.

    Without ranges a table would come through one connection and one task.
    ``keys`` names the column to split a table by; others are split by their first
    column of whole numbers. Its bounds come from a one-row query, and rows without
    a key are in the first range. A table without such a column, or without rows,
    is read at once.
    """

    database: JdbcTarget
    keys: dict[str, str] = field(default_factory=dict)
    ranges: int = 16

    def tables(self) -> list[str]:
        return self.database.tables()

    def read(self, table: str) -> DataFrame:
        whole = self.database.read(table)
        key = self.keys.get(table) or next((c.name for c in whole.schema if isinstance(c.dataType, IntegralType)), None)
        if key is None:
            return whole
        low, high = whole.agg(F.min(quote(key)), F.max(quote(key))).first()
        if low is None or low == high:
            return whole
        return self.database.read(table, key, low, high + 1, min(self.ranges, high - low + 1))


def as_source(spark: SparkSession, source: str | Source) -> Source:
    """A namespace's name stands for its tables."""
    return CatalogSource(spark, source) if isinstance(source, str) else source
