"""Stored copies of tables that take over only what changed in their source."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import require_checkpoint_root
from ledgerline.sources.catalog import quote
from ledgerline.sources.sinks import CatalogTarget

PART = "_part"
NO_LABEL = "none"


def row_differences(source: DataFrame, copy: DataFrame) -> DataFrame:
    """(change, copies, columns of the rows): which rows one side holds more often than the other.

    Whole rows are compared, NULL equal to NULL, since keys may be missing or
    repeated. A row that the source holds more often is 'added', one that the copy
    does is 'removed', and ``copies`` is by how many. Both sides are counted in one
    aggregate, which Spark begins before the shuffle, so repeated rows cost nothing.
    """
    both = source.withColumn("_n", F.lit(1)).unionByName(copy.withColumn("_n", F.lit(-1)))
    counted = both.groupBy(*map(quote, source.columns)).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return counted.select(F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change"), F.abs("_n").alias("copies"), *map(quote, source.columns))


def _repeated(changes: DataFrame, change: str) -> DataFrame:
    """The rows of one kind of change, each as often as it counts."""
    rows = changes.where(F.col("change") == change).withColumn("_", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.drop("_", "change", "copies")


@dataclass
class SyncedTable:
    """A catalog table that is stored in parts and brought up to date part by part.

    ``part`` gives the label of each row's part, such as its month; it must depend
    on the row alone. Only parts with changes are written again, below a new
    folder, and the catalog moves to each once all are written. Former files stay
    for readers that still use them, and for the caller to prune.
    """

    target: CatalogTarget
    name: str
    part: Column

    def _write(self, df: DataFrame) -> tuple[str, list[str]]:
        """Write rows below a new folder; the folder, and the labels of its parts."""
        folder = f"{self.target.path(self.name)}/v-{uuid.uuid4().hex[:16]}"
        labelled = df.withColumn(PART, F.coalesce(self.part.cast("string"), F.lit(NO_LABEL)))
        labelled.write.partitionBy(PART).parquet(folder)
        stored = df.sparkSession.read.schema(labelled.schema).parquet(folder)
        return folder, [row[0] for row in stored.select(PART).distinct().collect()]

    def create(self, df: DataFrame) -> None:
        """Store ``df`` as the first state of the copy, in place of an earlier table of this name."""
        spark, name = self.target.spark, self.target.name(self.name)
        self.target.ensure()
        folder, _ = self._write(df)
        columns = ", ".join(f"{quote(field.name)} {field.dataType.simpleString()}" for field in df.schema)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}, {PART} string) USING parquet PARTITIONED BY ({PART}) LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")

    def read(self) -> DataFrame:
        return self.target.read(self.name).drop(PART)

    def read_parts(self, labels: list[str]) -> DataFrame:
        """The rows of the parts with these labels."""
        return self.target.read(self.name).where(F.col(PART).isin(labels)).drop(PART)

    def replace_parts(self, df: DataFrame, labels: list[str]) -> None:
        """Store ``df``, whose rows all belong to these parts, in their place, one part after the other."""
        spark, name = self.target.spark, self.target.name(self.name)
        folder, written = self._write(df)
        for part in labels:
            spec = "PARTITION ({} = '{}')".format(PART, part.replace("\\", "\\\\").replace("'", "\\'"))
            if part in written:
                path = f"{folder}/{PART}={_escaped(part)}"
                spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {spec}")
                spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION '{path}'")
            else:
                spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {spec}")
        spark.catalog.refreshTable(name)

    def sync(self, source: DataFrame) -> DataFrame:
        """Make the copy equal to ``source``, which has the same columns, and return :func:`row_differences`.

        A run that breaks off leaves whole parts, old or new; the next one finds
        what is still missing.
        """
        require_checkpoint_root(source.sparkSession)
        changes = row_differences(source, self.read()).checkpoint()
        label = F.coalesce(self.part.cast("string"), F.lit(NO_LABEL))
        touched = [row[0] for row in changes.select(label).distinct().collect()]  # one row per part
        if touched:
            before = self.read_parts(touched)
            self.replace_parts(before.exceptAll(_repeated(changes, "removed")).unionAll(_repeated(changes, "added")), touched)
        return changes


def _escaped(label: str) -> str:
    """A part's label as Spark writes it in the name of its folder."""
    return reduce(lambda text, c: text.replace(c, f"%{ord(c):02X}"), "%\"#'*/:=?\\\x7f{[]^", label)
