"""Writing tables: replace, truncate-and-reload.

Each load returns the number of rows it read from the source, measured with
``DataFrame.observe`` on the very write that stores them, so the target is
never counted again.

Safe publishing. Spark reads lazily, during the write, so a plain
``overwrite`` would drop the old target before the source has been read.
Catalog targets therefore write every replacement into a fresh version
folder below the table's location and move the catalog entry onto it only
once the write has committed: if reading the source fails, the old table is
still in place and the data is written exactly once. JDBC targets cannot be
swapped that way, so they first cut the source's lineage with a reliable
``checkpoint()`` into the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.catalog import create_namespace, qualified, quote
from ledgerline.sources.raw import path_exists


def _stage(df: DataFrame, safe: bool) -> DataFrame:
    """Fully read the source into the checkpoint folder before any target change."""
    return df.checkpoint(eager=True) if safe else df


def _write_counted(df: DataFrame, write) -> int:
    """Run ``write(observed_df)`` and return the rows that went through it."""
    obs = Observation("rows_read")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write(observed)
    return int(obs.get.get("rows", 0))


def fold_identifiers(df: DataFrame) -> DataFrame:
    """Upper-case every column name; values and types stay as they are."""
    return df.toDF(*[c.upper() for c in df.columns])


def folded_target(database: str, schema: str, table: str) -> str:
    """Upper-case three-part ``DATABASE.SCHEMA.TABLE`` name of a warehouse load."""
    return ".".join(part.upper() for part in (database, schema, table))


@dataclass
class CatalogTarget:
    """A namespace of the Spark catalog whose tables live below ``location``.

    Tables are external Parquet tables at ``{location}/{table}``, so their
    files sit in the shared folder chosen by the caller rather than in the
    session's warehouse directory.
    """

    spark: SparkSession
    namespace: str
    location: str

    def ensure(self) -> None:
        create_namespace(self.spark, self.namespace, self.location)

    def name(self, table: str) -> str:
        return qualified(self.namespace, table)

    def path(self, table: str) -> str:
        return f"{self.location.rstrip('/')}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def replace(self, df: DataFrame, table: str) -> int:
        """Replace the target wholesale; it takes the source's schema.

        The rows go to a new version folder first; only after the write
        committed does the catalog entry move to it (re-pointed in one step
        when the layout is unchanged, otherwise dropped and re-created), so a
        failed source read leaves the old table untouched.
        Earlier version folders are left in place for the caller to prune.
        """
        self.ensure()
        version = f"{self.path(table)}/v-{uuid.uuid4().hex[:16]}"
        rows = _write_counted(
            df, lambda frame: frame.write.mode("errorifexists").parquet(version))
        if self.exists(table) and self.read(table).schema == self.spark.read.parquet(version).schema:
            # same layout: one catalog update moves readers to the new files
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{version}'")
            self.spark.catalog.refreshTable(self.name(table))
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
            self.spark.catalog.createTable(self.name(table), path=version, source="parquet")
        return rows

    def truncate_load(self, df: DataFrame, table: str) -> int:
        """Empty and reload, keeping an existing target's schema; create it if absent.

        Source columns are matched to the target's by name before anything
        is emptied, so a source column the target lacks fails the load with
        the old rows still in place.
        """
        self.ensure()
        if not self.exists(table):
            return self.replace(df, table)
        aligned = align_to_schema(df, self.read(table).schema)

        def write(frame: DataFrame) -> None:
            frame.write.insertInto(self.name(table), overwrite=True)

        return _write_counted(aligned, write)


def align_to_schema(df: DataFrame, schema) -> DataFrame:
    """Match source columns to a target layout by name (case-insensitive).

    Target columns missing from the source become typed NULLs; a source
    column the target lacks is an error, raised before anything is written.
    """
    by_lower = {c.lower(): c for c in df.columns}
    target_lower = {f.name.lower() for f in schema.fields}
    extra = [c for c in df.columns if c.lower() not in target_lower]
    if extra:
        raise ValueError(f"source columns missing from target: {extra}")
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        value = F.col(quote(src)) if src is not None else F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


@dataclass
class ParquetTarget:
    """Plain Parquet datasets at ``{location}/{table}``, with no catalog entry."""

    spark: SparkSession
    location: str

    def path(self, table: str) -> str:
        return f"{self.location.rstrip('/')}/{table}"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def ensure(self) -> None:
        """Nothing to prepare: folders come with the first write."""

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def replace(self, df: DataFrame, table: str) -> int:
        staged = _stage(df, True)
        return _write_counted(
            staged, lambda frame: frame.write.mode("overwrite").parquet(self.path(table)))

    def truncate_load(self, df: DataFrame, table: str) -> int:
        """Reload an existing dataset in its own layout; create it if absent."""
        return self.replace(align_to_schema(df, self.read(table).schema) if self.exists(table) else df, table)


@dataclass
class JdbcTarget:
    """Tables of a JDBC database, written with Spark's JDBC writer.

    ``schema`` qualifies the table names; ``properties`` carries driver,
    user and password. Writes go out in parallel from ``numPartitions``
    partitions with batched inserts. The source is checkpointed first, so a
    failing read leaves the old target in place, and the rows read are the
    rows of that checkpoint: Spark's JDBC writer runs as a separate action
    that observed metrics do not reach, so the load counts the
    checkpointed copy the write then reads, not the target.
    """

    spark: SparkSession
    url: str
    schema: str | None = None
    properties: dict | None = None
    num_partitions: int = 8
    batch_size: int = 10000
    quote: str = '"'

    def name(self, table: str) -> str:
        """The quoted name, so that case and odd characters stay as they are."""
        parts = [self.schema, table] if self.schema else [table]
        return ".".join(f"{self.quote}{part.replace(self.quote, self.quote * 2)}{self.quote}" for part in parts)

    def tables(self) -> list[str]:
        """The base tables of the schema, from the database's own metadata."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self._options().items():
            properties.setProperty(key, str(value))
        if "driver" in self._options():
            jvm.java.lang.Class.forName(self._options()["driver"])
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            found, names = connection.getMetaData().getTables(None, self.schema, "%", None), []
            while found.next():
                if found.getString("TABLE_TYPE") in ("TABLE", "BASE TABLE"):
                    names.append(found.getString("TABLE_NAME"))
            return sorted(names)
        finally:
            connection.close()

    def ensure(self) -> None:
        """Nothing to prepare: the schema belongs to the database's owner."""

    def exists(self, table: str) -> bool:
        """Whether the table is listed; a failing connection raises."""
        return table in self.tables()

    def _options(self) -> dict:
        return dict(self.properties or {})

    def read(self, table: str, split_column: str | None = None,
             lower: int | None = None, upper: int | None = None,
             partitions: int | None = None) -> DataFrame:
        """Read a table; with a numeric split column the read is partitioned."""
        reader = self.spark.read.format("jdbc").option("url", self.url) \
            .option("dbtable", self.name(table)).option("preferTimestampNTZ", "true") \
            .options(**self._options())
        if split_column is not None:
            reader = reader.option("partitionColumn", split_column) \
                .option("lowerBound", str(lower)).option("upperBound", str(upper)) \
                .option("numPartitions", str(partitions or self.num_partitions))
        return reader.load()

    def _writer(self, frame: DataFrame, table: str, truncate: bool):
        return frame.write.format("jdbc").mode("overwrite").option("url", self.url) \
            .option("dbtable", self.name(table)) \
            .option("batchsize", str(self.batch_size)) \
            .option("numPartitions", str(self.num_partitions)) \
            .option("truncate", "true" if truncate else "false") \
            .options(**self._options())

    def _load(self, df: DataFrame, table: str, truncate: bool) -> int:
        staged = _stage(df, True)
        rows = staged.count()
        self._writer(staged, table, truncate).save()
        return rows

    def replace(self, df: DataFrame, table: str) -> int:
        """Drop and recreate the target from the source; it takes the source's schema."""
        return self._load(df, table, truncate=False)

    def truncate_load(self, df: DataFrame, table: str) -> int:
        """Empty and reload an existing target in its own layout; create it if absent."""
        if not self.exists(table):
            return self.replace(df, table)
        existing = self.read(table).schema
        return self._load(align_to_schema(df, existing), table, truncate=True)


#: Every target has ensure, exists, read, replace and truncate_load.
Target = CatalogTarget | ParquetTarget | JdbcTarget
