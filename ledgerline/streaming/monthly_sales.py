"""The monthly sales mart maintained while orders and order lines stream in.

Orders and lines arrive as two streams, in any order and with any delay
between a line and its order, so a stream-stream join with a watermark
would lose late pairs. The two streams are unioned into one query and every
micro-batch, in ``foreachBatch``:

1. stores its raw orders and lines under its own ``batch_id``;
2. forms exactly the join pairs that became possible with it: its lines
   with every order seen up to now, plus earlier lines with its orders (a
   pair whose two rows arrive in batches ``a`` and ``b`` is formed once, in
   batch ``max(a, b)``);
3. stages the pairs exactly as the batch mart does (cents, month of the
   order, catalogue name) and writes per-group increments: revenue, priced
   lines, and the number of ``(group, order_id)`` keys not seen before.

The mart is the sum of the increments, with the average formed at the end.
Rerunning a batch replaces its own partitions, so a restart never counts
twice.

All state is partitioned by ``bucket`` (a range of ``order_id``) as well as
``batch_id``. Every join partner of a batch's rows shares their bucket, so a
batch reads only the buckets its own rows touch. Ids mostly follow arrival, so
these are the latest ranges and those of late rows: a semi join on the bucket,
which Spark turns into dynamic partition pruning of the state scan. A small
batch then costs a share of the state instead of all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, LongType, StringType,
                               StructType)

from ledgerline.functions.expressions import REVENUE_TYPE, decimal_ratio, join_null_safe
from ledgerline.operators.sales import MART_COLUMNS, sales_lines, sort_mart
from ledgerline.operators.staging import stg_order_items, stg_orders, stg_products
from ledgerline.streaming.sources import read_or_empty, state_path, write_batch_partition

GROUP = ["product_name", "month"]

# Order ids in each bucket of the state; a batch reads the buckets it touches.
DEFAULT_BUCKET_IDS = 1_000_000


def tagged_union(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One stream carrying both inputs: ``kind`` plus an ``order`` or ``line`` struct."""
    order_type = orders.select(F.struct(*orders.columns).alias("s")).schema["s"].dataType
    line_type = items.select(F.struct(*items.columns).alias("s")).schema["s"].dataType
    tagged_orders = orders.select(F.lit("order").alias("kind"),
                                  F.struct(*orders.columns).alias("order"),
                                  F.lit(None).cast(line_type).alias("line"))
    tagged_lines = items.select(F.lit("line").alias("kind"),
                                F.lit(None).cast(order_type).alias("order"),
                                F.struct(*items.columns).alias("line"))
    return tagged_orders.unionByName(tagged_lines)


def _with_batch(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))


def order_bucket(order_id, bucket_ids: int):
    """The state bucket of an order id, taken on the staged (bigint) id; -1 without one."""
    bucket = F.floor(order_id.cast("bigint") / F.lit(bucket_ids))
    return F.coalesce(bucket, F.lit(-1)).cast("bigint")


def _write_state(df: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's rows under (bucket, batch_id); large buckets are written by many tasks."""
    write_batch_partition(_with_batch(df, batch_id).hint("rebalance", "bucket"), path,
                          ["bucket", "batch_id"])


def _in_buckets(state: DataFrame, rows: DataFrame) -> DataFrame:
    """The state rows whose bucket also holds one of ``rows``."""
    return state.join(rows.select("bucket").distinct(), "bucket", "left_semi")


def apply_batch(batch: DataFrame, batch_id: int, state: str, products: DataFrame,
                order_schema: StructType, line_schema: StructType,
                bucket_ids: int = DEFAULT_BUCKET_IDS) -> None:
    """Fold one micro-batch of orders and lines into the mart's increments."""
    spark = batch.sparkSession
    orders_path, lines_path = state_path(state, "orders"), state_path(state, "lines")
    batch = batch.persist()
    new_orders = batch.where(F.col("kind") == "order").select("order.*")
    new_lines = batch.where(F.col("kind") == "line").select("line.*")
    _write_state(new_orders.withColumn("bucket", order_bucket(F.col("order_id"), bucket_ids)),
                 orders_path, batch_id)
    _write_state(new_lines.withColumn("bucket", order_bucket(F.col("order_id"), bucket_ids)),
                 lines_path, batch_id)
    batch.unpersist()

    seen_orders = read_or_empty(spark, orders_path, _plus_state_columns(order_schema))
    seen_lines = read_or_empty(spark, lines_path, _plus_state_columns(line_schema))
    current = F.col("batch_id") == F.lit(batch_id)
    lines_now = seen_lines.where(current)
    orders_now = seen_orders.where(current)
    orders_so_far = _in_buckets(seen_orders.where(F.col("batch_id") <= F.lit(batch_id)),
                                lines_now)
    lines_before = _in_buckets(seen_lines.where(F.col("batch_id") < F.lit(batch_id)),
                               orders_now)
    catalogue = stg_products(products)
    pairs = sales_lines(stg_order_items(lines_now), stg_orders(orders_so_far), catalogue) \
        .unionByName(sales_lines(stg_order_items(lines_before), stg_orders(orders_now),
                                 catalogue))
    pairs = pairs.select(*GROUP, "order_id", "price_usd",
                         order_bucket(F.col("order_id"), bucket_ids).alias("bucket")).persist()
    try:
        revenue = pairs.groupBy(*GROUP).agg(
            F.sum("price_usd").alias("revenue"),
            F.count("price_usd").alias("priced_lines"))
        keys_path = state_path(state, "group_orders")
        key_columns = GROUP + ["order_id", "bucket"]
        keys_schema = pairs.select(*key_columns).schema.add("batch_id", LongType())
        earlier_keys = _in_buckets(
            read_or_empty(spark, keys_path, keys_schema)
            .where(F.col("batch_id") < F.lit(batch_id)), pairs).drop("batch_id")
        new_keys = join_null_safe(pairs.select(*key_columns).distinct(), earlier_keys,
                                  key_columns, "left_anti")
        _write_state(new_keys, keys_path, batch_id)
        key_counts = new_keys.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("new_orders"))
        deltas = _group_increments(revenue, key_counts)
        write_batch_partition(_with_batch(deltas, batch_id), state_path(state, "deltas"),
                              ["batch_id"])
    finally:
        pairs.unpersist()


def _plus_state_columns(schema: StructType) -> StructType:
    return StructType(schema.fields).add("bucket", LongType()).add("batch_id", LongType())


def _group_increments(revenue: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Every group of the batch with its revenue and new-order increments.

    A union and a re-group rather than a full outer join, so the NULL
    product name and NULL month groups line up like any other.
    """
    both = revenue.select(*GROUP, "revenue", "priced_lines",
                          F.lit(0).cast("bigint").alias("new_orders")).unionByName(
        key_counts.select(*GROUP, F.lit(None).cast(REVENUE_TYPE).alias("revenue"),
                          F.lit(0).cast("bigint").alias("priced_lines"),
                          F.col("new_orders").cast("bigint")))
    return both.groupBy(*GROUP).agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
                                    F.sum("priced_lines").alias("priced_lines"),
                                    F.sum("new_orders").alias("new_orders"))


def start(orders: DataFrame, items: DataFrame, products: DataFrame, state: str,
          checkpoint: str, available_now: bool = True, bucket_ids: int = DEFAULT_BUCKET_IDS):
    """Start maintaining the mart from an order stream and a line stream.

    ``bucket_ids`` is fixed for the life of a state folder; size it so a typical
    micro-batch touches a small share of the buckets.
    """
    order_schema, line_schema = orders.schema, items.schema
    writer = tagged_union(orders, items).writeStream \
        .option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda df, batch_id: apply_batch(
            df, batch_id, state, products, order_schema, line_schema, bucket_ids))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_mart(spark: SparkSession, state: str) -> DataFrame:
    """The mart as of the last committed batch, in the batch mart's layout and types."""
    deltas_schema = StructType() \
        .add("product_name", StringType()).add("month", DateType()) \
        .add("revenue", DecimalType(38, 2)).add("priced_lines", LongType()) \
        .add("new_orders", LongType()).add("batch_id", LongType())
    deltas = read_or_empty(spark, state_path(state, "deltas"), deltas_schema)
    totals = deltas.groupBy(*GROUP).agg(
        F.sum("revenue").alias("revenue"), F.sum("priced_lines").alias("priced_lines"),
        F.sum("new_orders").alias("order_count"))
    revenue = F.when(F.col("priced_lines") > 0, F.col("revenue")).cast(REVENUE_TYPE)
    mart = totals.select(*GROUP, revenue.alias("revenue_usd"),
                         F.col("order_count").cast("bigint").alias("order_count"))
    return sort_mart(mart.select(*GROUP, "revenue_usd", "order_count",
                                 decimal_ratio("revenue_usd", "order_count", 20)
                                 .alias("avg_order_value_usd")).select(*MART_COLUMNS))
