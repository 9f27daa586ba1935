"""Streaming jobs: restarts resume without loss or repeats, reruns never double count."""

from __future__ import annotations

import os
import shutil
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.operators import sales, staging
from ledgerline.streaming import daily_pageviews, ingest, monthly_sales, order_upsert
from ledgerline.streaming.sources import folder_stream


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files, then return their paths in order."""
    df.repartition(parts).write.parquet(folder)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def test_ingest_resumes_after_stop_without_loss_or_repeats(spark, sf0001, scratch):
    source = spark.read.parquet(os.path.join(sf0001, "website_pageviews.parquet"))
    files = _split_into_files(spark, source, os.path.join(scratch, "split"), 4)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    target, checkpoint = os.path.join(scratch, "target"), os.path.join(scratch, "ck")
    for f in files[:2]:
        shutil.copy(f, landing)
    stream = folder_stream(spark, landing, source.schema, max_files_per_trigger=1)
    ingest.ingest_to_table(stream, target, checkpoint).awaitTermination()
    for f in files[2:]:
        shutil.copy(f, landing)
    # a restart from the saved progress picks up only the files not yet seen
    stream = folder_stream(spark, landing, source.schema, max_files_per_trigger=1)
    ingest.ingest_to_table(stream, target, checkpoint).awaitTermination()
    ingest.ingest_to_table(stream, target, checkpoint).awaitTermination()
    assert _bag(spark.read.parquet(target)) == _bag(source)


def test_daily_counts_survive_batch_reruns_and_late_rows(spark, scratch):
    schema = "website_pageview_id bigint, created_at timestamp_ntz, " \
             "website_session_id bigint, pageview_url string"
    # made up for the test: page views, one repeated, one three days late, one undated
    first = spark.createDataFrame([
        (1, "2024-01-01 10:00:00", 7, "/home"), (2, "2024-01-01 10:01:00", 7, "/products"),
        (2, "2024-01-01 10:01:00", 7, "/products"), (3, "2024-01-02 09:00:00", 8, "/home"),
    ], "website_pageview_id bigint, created_at string, website_session_id bigint, "
       "pageview_url string").withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    late = spark.createDataFrame([
        (4, "2023-12-29 23:00:00", 9, "/home"), (2, "2024-01-01 10:01:00", 7, "/products"),
        (5, "2024-01-01 11:00:00", 7, "/cart"), (6, None, 10, "/home"),
    ], "website_pageview_id bigint, created_at string, website_session_id bigint, "
       "pageview_url string").withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    assert first.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
    # batch 1 is applied twice, as after a failure; it must not count twice
    state = os.path.join(scratch, "state")
    daily_pageviews.apply_batch(first, 0, state)
    daily_pageviews.apply_batch(late, 1, state)
    daily_pageviews.apply_batch(late, 1, state)
    got = {r.day.isoformat(): (r.pageviews, r.sessions)
           for r in daily_pageviews.daily_counts(spark, state).collect()}
    assert got == {"2023-12-29": (1, 1), "2024-01-01": (3, 1), "2024-01-02": (1, 1)}


def test_streaming_mart_equals_batch_mart_when_lines_come_first(spark, sf0001, scratch):
    orders = spark.read.parquet(os.path.join(sf0001, "store_orders.parquet"))
    items = spark.read.parquet(os.path.join(sf0001, "order_items.parquet"))
    products = spark.read.parquet(os.path.join(sf0001, "products.parquet"))
    state = os.path.join(scratch, "state")
    tagged = monthly_sales.tagged_union(orders, items)
    lines_only = tagged.where(F.col("kind") == "line")
    is_order = F.col("kind") == "order"
    early = F.col("order.created_at") < F.lit("2025-01-01").cast("timestamp_ntz")
    orders_half = tagged.where(is_order & early)
    orders_rest = tagged.where(is_order & ~F.coalesce(early, F.lit(False)))
    for batch_id, batch in enumerate([lines_only, orders_half, orders_rest]):
        monthly_sales.apply_batch(batch, batch_id, state, products, orders.schema, items.schema)
    monthly_sales.apply_batch(orders_rest, 2, state, products, orders.schema, items.schema)
    want = sales.monthly_sales_summary(staging.stg_order_items(items),
                                       staging.stg_orders(orders), staging.stg_products(products))
    assert _bag(monthly_sales.current_mart(spark, state)) == _bag(want)


def test_upsert_keeps_newest_version_per_order(spark, scratch):
    schema = "order_id bigint, created_at timestamp_ntz, price_usd double"
    # made up for the test: order 1 restated in a later batch, a keyless row
    first = spark.createDataFrame([(1, None, 10.0), (2, None, 5.0), (None, None, 1.0)], schema)
    second = spark.createDataFrame([(1, None, 12.5)], schema)
    state = os.path.join(scratch, "state")
    order_upsert.apply_batch(first, 0, state)
    order_upsert.apply_batch(second, 1, state)
    order_upsert.apply_batch(second, 1, state)
    current = {r.order_id: r.price_usd
               for r in order_upsert.current_orders(spark, state, first.schema).collect()}
    assert current == {1: 12.5, 2: 5.0}


def test_last_arrival_wins_within_a_batch(spark, scratch):
    # made up for the test: order 1 restated at a lower price
    rows = spark.createDataFrame([(1, None, 20.0), (1, None, 12.5)],
                                 "order_id bigint, created_at timestamp_ntz, price_usd double")
    order_upsert.apply_batch(rows, 0, scratch)
    assert [r.price_usd for r in order_upsert.current_orders(spark, scratch, rows.schema).collect()] == [12.5]


def test_streaming_mart_batch_reads_only_its_buckets(spark, sf0001, scratch):
    orders = spark.read.parquet(os.path.join(sf0001, "store_orders.parquet"))
    items = spark.read.parquet(os.path.join(sf0001, "order_items.parquet"))
    products = spark.read.parquet(os.path.join(sf0001, "products.parquet"))
    state = os.path.join(scratch, "state")
    tagged = monthly_sales.tagged_union(orders, items)
    one_order = items.where(F.col("order_id").isNotNull()).agg(F.min("order_id")).first()[0]
    is_line = F.col("kind") == "line"
    late_lines = is_line & (F.col("line.order_id") == one_order)
    monthly_sales.apply_batch(tagged.where(~late_lines), 0, state, products,
                              orders.schema, items.schema, bucket_ids=20)
    monthly_sales.apply_batch(tagged.where(late_lines), 1, state, products,
                              orders.schema, items.schema, bucket_ids=20)
    want = sales.monthly_sales_summary(staging.stg_order_items(items),
                                       staging.stg_orders(orders), staging.stg_products(products))
    assert _bag(monthly_sales.current_mart(spark, state)) == _bag(want)
    # the second batch's order lookup scans only the buckets of its own lines
    schema = monthly_sales._plus_state_columns(orders.schema)
    seen = spark.read.schema(schema).parquet(os.path.join(state, "orders"))
    lines = spark.read.schema(monthly_sales._plus_state_columns(items.schema)) \
        .parquet(os.path.join(state, "lines")).where(F.col("batch_id") == 1)
    looked_up = monthly_sales._in_buckets(seen, lines)
    plan = looked_up._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruningexpression(bucket" in plan
    assert looked_up.select("bucket").distinct().count() == 1
