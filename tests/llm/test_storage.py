"""Intermediate tables leave nothing behind but their own files."""

import time

from pyspark.sql import functions as F

from ledgerline.llm import storage


def _shuffled_files(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
    return {name for i in range(blocks.size()) if (name := blocks.apply(i).name()).startswith("shuffle_")}


def test_shuffle_files_go_with_the_query(spark):
    before, setting = _shuffled_files(spark), spark.conf.get(storage._CLEANUP)
    copy = storage.stored(spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count(), "counts")
    for _ in range(50):  # Spark deletes them in the background
        if not (left := _shuffled_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left and copy.count() == 100 and spark.conf.get(storage._CLEANUP) == setting
