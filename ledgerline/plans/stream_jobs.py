"""Runnable streaming jobs over the raw tables read as file streams.

Each job streams its raw datasets from ``raw_dir``, keeps its progress and
state below ``spark.checkpoint.dir`` (a fresh folder per run), processes
everything present (``availableNow``) and returns the maintained result.
Started again with the same folders, a job resumes from its saved progress
and picks up only files it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.replication import fresh_target
from ledgerline.session import run_folder
from ledgerline.sources.raw import RawLayer
from ledgerline.streaming import daily_pageviews, ingest, monthly_sales, order_upsert
from ledgerline.streaming.sources import file_stream


def _finish(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def stream_pageviews_to_table(spark: SparkSession, raw_dir: str,
                              folder: str | None = None) -> DataFrame:
    """Ingest page views as a stream into a Parquet target and read the target back.

    The query is started a second time on the same checkpoint, as a restart
    would: it finds no unseen files and writes nothing more.
    """
    folder = folder or run_folder(spark, "pageview_ingest")
    target, checkpoint = f"{folder}/target", f"{folder}/checkpoint"
    for _ in range(2):
        _finish(ingest.ingest_to_table(file_stream(spark, raw_dir, "website_pageviews"),
                                       target, checkpoint))
    return spark.read.parquet(target)


def streaming_daily_pageviews(spark: SparkSession, raw_dir: str,
                              folder: str | None = None) -> DataFrame:
    """Per-day distinct page views and visits, maintained batch by batch."""
    folder = folder or run_folder(spark, "daily_pageviews")
    state, checkpoint = f"{folder}/state", f"{folder}/checkpoint"
    _finish(daily_pageviews.start(file_stream(spark, raw_dir, "website_pageviews"),
                                  state, checkpoint))
    return daily_pageviews.daily_counts(spark, state)


def streaming_monthly_sales(spark: SparkSession, raw_dir: str,
                            folder: str | None = None) -> DataFrame:
    """The monthly sales mart maintained from streamed orders and order lines."""
    folder = folder or run_folder(spark, "streaming_mart")
    state, checkpoint = f"{folder}/state", f"{folder}/checkpoint"
    _finish(monthly_sales.start(file_stream(spark, raw_dir, "store_orders"),
                                file_stream(spark, raw_dir, "order_items"),
                                RawLayer(spark, raw_dir).products, state, checkpoint))
    return monthly_sales.current_mart(spark, state)


def stream_order_upsert(spark: SparkSession, raw_dir: str,
                        folder: str | None = None) -> DataFrame:
    """Upsert streamed order rows by ``order_id``; return the compacted current state."""
    folder = folder or run_folder(spark, "order_upsert")
    state, checkpoint = f"{folder}/state", f"{folder}/checkpoint"
    stream = file_stream(spark, raw_dir, "store_orders")
    _finish(order_upsert.start(stream, state, checkpoint))
    return order_upsert.compact(spark, state, stream.schema, fresh_target(spark, "orders"))


# Reference SQL (DuckDB dialect) for the final state of the streaming jobs
# once all input is processed, used by the tests.
STREAM_PAGEVIEWS_TO_TABLE_SQL = "SELECT * FROM website_pageviews"

STREAMING_DAILY_PAGEVIEWS_SQL = """
SELECT CAST(created_at AS DATE) AS day,
       CAST(COUNT(DISTINCT website_pageview_id) AS BIGINT) AS pageviews,
       CAST(COUNT(DISTINCT website_session_id) AS BIGINT) AS sessions
FROM website_pageviews WHERE created_at IS NOT NULL GROUP BY 1
"""
