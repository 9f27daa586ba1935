"""Per-day page view and visit counts kept current as page views stream in.

Distinct counts cannot be kept by Spark's streaming aggregation, and a
watermark would drop rows that arrive late; instead each micro-batch
updates two state tables with ``foreachBatch``:

* ``keys``: the distinct ``(day, website_pageview_id, website_session_id)``
  seen so far, partitioned by ``month`` and ``batch_id``;
* ``deltas``: per batch and day, how many page views and visits were new.

A batch reads only the ``keys`` partitions of the months it touches (a
semi-join on ``month`` that Spark turns into partition pruning) and of
earlier batches, anti-joins its own keys against them, and writes its new
keys and counts under its own ``batch_id``. A late row lands in its own
day's partition like any other, so lateness never drops a row, and state
grows with distinct keys, not with time. Rerunning a batch replaces its
own partitions, so a restart never counts twice. The daily table is the
sum of the deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from ledgerline.streaming.sources import read_or_empty, state_path, write_batch_partition

KEYS_SCHEMA = StructType([
    StructField("website_pageview_id", LongType()),
    StructField("website_session_id", LongType()),
    StructField("day", DateType()),
    StructField("month", DateType()),
    StructField("batch_id", LongType()),
])
DELTAS_SCHEMA = StructType([
    StructField("day", DateType()),
    StructField("pageviews", LongType()),
    StructField("sessions", LongType()),
    StructField("batch_id", LongType()),
])


def apply_batch(batch: DataFrame, batch_id: int, state: str) -> None:
    """Fold one micro-batch of page views into the state tables."""
    spark = batch.sparkSession
    keys = batch.where(F.col("created_at").isNotNull()).select(
        "website_pageview_id", "website_session_id",
        F.to_date("created_at").alias("day")).distinct() \
        .withColumn("month", F.trunc("day", "month")).persist()
    try:
        months = keys.select("month").distinct()
        prior = read_or_empty(spark, state_path(state, "keys"), KEYS_SCHEMA) \
            .where(F.col("batch_id") < F.lit(batch_id)) \
            .join(months, "month", "left_semi")
        new_views = keys.join(prior.select("day", "website_pageview_id"),
                              ["day", "website_pageview_id"], "left_anti")
        new_sessions = keys.select("day", "website_session_id").distinct().join(
            prior.select("day", "website_session_id").distinct(), ["day", "website_session_id"],
            "left_anti")
        deltas = new_views.groupBy("day").agg(F.count(F.lit(1)).alias("pageviews")).join(
            new_sessions.groupBy("day").agg(F.count(F.lit(1)).alias("sessions")),
            "day", "full")
        write_batch_partition(
            new_views.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .select(*KEYS_SCHEMA.fieldNames()),
            state_path(state, "keys"), ["month", "batch_id"])
        write_batch_partition(
            deltas.select("day",
                          F.coalesce("pageviews", F.lit(0)).cast("bigint").alias("pageviews"),
                          F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
                          F.lit(batch_id).cast("bigint").alias("batch_id")),
            state_path(state, "deltas"), ["batch_id"])
    finally:
        keys.unpersist()


def start(stream: DataFrame, state: str, checkpoint: str, available_now: bool = True):
    """Start the counting query over a page-view stream; return it."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, state))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_counts(spark: SparkSession, state: str) -> DataFrame:
    """The current per-day counts: the sum of every batch's increments."""
    deltas = read_or_empty(spark, state_path(state, "deltas"), DELTAS_SCHEMA)
    return deltas.groupBy("day").agg(
        F.sum("pageviews").cast("bigint").alias("pageviews"),
        F.sum("sessions").cast("bigint").alias("sessions"))
