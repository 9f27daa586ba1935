"""Replication from a source that is no Spark catalog."""

import os

import pytest

from ledgerline.plans import replication
from ledgerline.sources.origins import DatabaseSource
from ledgerline.sources.sinks import ParquetTarget


class StandIn:
    """Stands for a database: tables in files, read whole or in ranges of a key."""

    def __init__(self, spark, folder, broken=()):
        self.spark, self.folder, self.broken, self.ranges = spark, folder, broken, {}

    def tables(self):
        return ["employees", "order_items", "products"]

    def read(self, table, split_column=None, lower=None, upper=None, partitions=None):
        rows = self.spark.read.parquet(os.path.join(self.folder, f"{table}.parquet"))
        if table in self.broken:
            raise ConnectionError(f"{table} is locked")
        if split_column:
            self.ranges[table] = (split_column, lower, upper, partitions)
            step = (upper - lower) / partitions
            cuts = [f"{split_column} >= {lower + i * step} AND {split_column} < {lower + (i + 1) * step}" for i in range(partitions)]
            parts = [rows.where(f"{cut} OR {split_column} IS NULL" if i == 0 else cut) for i, cut in enumerate(cuts)]
            rows = parts[0]
            for part in parts[1:]:
                rows = rows.unionAll(part)
        return rows


def test_whole_schema_in_ranges(spark, sf0001, scratch):
    database = StandIn(spark, sf0001)
    report = replication.replicate_schema(spark, DatabaseSource(database, {"employees": "manager_id"}, ranges=4), ParquetTarget(spark, scratch))
    counts = {t: database.read(t).count() for t in database.tables()}
    assert {r.table_name: r.row_count for r in report.collect()} == counts
    for table in counts:
        copy, source = ParquetTarget(spark, scratch).read(table), database.read(table)
        assert copy.exceptAll(source).count() == source.exceptAll(copy).count() == 0
    assert database.ranges["order_items"][0] == "order_item_id" and database.ranges["employees"][0] == "manager_id"
    assert database.ranges["order_items"][3] == 4


def test_failures_are_recorded_per_source_table(spark, sf0001, scratch):
    source = DatabaseSource(StandIn(spark, sf0001, broken={"order_items"}))
    with pytest.raises(ConnectionError):
        replication.replicate_schema(spark, source, ParquetTarget(spark, f"{scratch}/a"))
    assert ParquetTarget(spark, f"{scratch}/a").exists("employees") and not ParquetTarget(spark, f"{scratch}/a").exists("products")
    with pytest.raises(replication.ReplicationFailed) as failed:
        replication.replicate_isolated(spark, source, "wh", "s", scratch, target=ParquetTarget(spark, f"{scratch}/b"))
    rows = {r[0]: r for r in failed.value.report}
    assert {t: r[2] for t, r in rows.items()} == {"employees": "loaded", "order_items": "failed", "products": "loaded"}
    assert rows["products"][1] == "WH.S.PRODUCTS" and "locked" in rows["order_items"][4]
