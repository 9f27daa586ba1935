"""Copies that follow their source by differences."""

from collections import Counter

from pyspark.sql import functions as F

from ledgerline.plans.replication import fresh_target
from ledgerline.sources.synced import SyncedTable, row_differences

SCHEMA = "id long, part string, price double"


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_copy_follows_its_source(spark):
    old = [(1, "a", 1.0), (1, "a", 1.0), (1, "a", 1.0), (None, "a", None), (2, "b", 2.0), (3, None, 3.0), (4, "it's: 1/2", 4.0)]
    new = [(1, "a", 1.0), (None, "a", None), (None, "a", None), (3, None, 3.5), (5, "c", 5.0), (5, "c", 5.0), (4, "it's: 1/2", 4.0), (4, "it's: 1/2", 4.5)]
    before, after = spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)
    copy = SyncedTable(fresh_target(spark, "t_sync"), "t", F.col("part"))
    copy.create(before)
    assert _bag(copy.read()) == Counter(old)
    changes = _bag(copy.sync(after))
    assert changes == Counter([("removed", 2, 1, "a", 1.0), ("added", 1, None, "a", None), ("removed", 1, 2, "b", 2.0), ("removed", 1, 3, None, 3.0),
                               ("added", 1, 3, None, 3.5), ("added", 2, 5, "c", 5.0), ("added", 1, 4, "it's: 1/2", 4.5)])
    assert _bag(copy.read()) == Counter(new)
    assert copy.sync(after).count() == 0
    copy.sync(after.limit(0))
    assert copy.read().count() == 0
    copy.sync(before)
    assert _bag(copy.read()) == Counter(old)


def test_parts_without_changes_keep_their_files(spark):
    rows = spark.range(100).select("id", (F.col("id") % 4).cast("string").alias("part"), F.lit(1.0).alias("price"))
    copy = SyncedTable(fresh_target(spark, "t_sync"), "t", F.col("part"))
    copy.create(rows)
    files = set(copy.target.read("t").where("_part <> '2'").inputFiles())
    copy.sync(rows.withColumn("price", F.when(F.col("id") == 2, 9.0).otherwise(F.col("price"))))
    assert set(copy.target.read("t").where("_part <> '2'").inputFiles()) == files
    assert copy.read().where("price = 9").count() == 1


def test_first_copy_without_rows(spark):
    rows = spark.createDataFrame([(1, "a", 1.0)], SCHEMA)
    copy = SyncedTable(fresh_target(spark, "t_sync"), "t", F.col("part"))
    copy.create(rows.limit(0))
    assert row_differences(rows, copy.read()).count() == 1
    copy.sync(rows)
    assert _bag(copy.read()) == Counter([(1, "a", 1.0)])
