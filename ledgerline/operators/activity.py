"""Stretches of continuous activity within visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.traffic import seconds_between


def sessionize_pageviews(pageviews: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per stretch of a visit in which no two page views are further apart than the gap.

    Page views within one time slot no longer than the gap always belong together,
    so each slot of a visit is first reduced to one row: its last page view, with
    the time of the first and the number of different ones. Slots end with the hour,
    and page views are shuffled by visit and hour, which spreads a crawler visit.
    Only the slots, of which it has no more than the time span holds, are then
    ordered per visit to find the gaps. Repeated rows of a page view count once.
    """
    hour = F.date_trunc("hour", "created_at")
    views = pageviews.select("website_pageview_id", "website_session_id", "created_at").repartition("website_session_id", hour) \
        .withColumn("slot", F.window("created_at", f"{gap_minutes} minutes")["start"])
    in_slot = Window.partitionBy("website_session_id", hour, "slot").orderBy("created_at", "website_pageview_id")
    so_far = in_slot.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slots = views.select(
        "website_session_id", F.first("created_at").over(so_far).alias("started_at"), F.col("created_at").alias("ended_at"),
        F.dense_rank().over(so_far).alias("pageviews"), F.lead("created_at").over(in_slot).alias("next_at")).where(F.col("next_at").isNull())
    in_order = Window.partitionBy("website_session_id").orderBy("started_at")
    idle = F.col("started_at") > F.lag("ended_at").over(in_order) + F.make_dt_interval(mins=F.lit(gap_minutes))
    parted = slots.withColumn("idle", F.coalesce(idle, F.lit(False)).cast("int")).withColumn("stretch", F.sum("idle").over(in_order))
    return parted.groupBy("website_session_id", "stretch").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("pageviews").alias("pageviews"),
    ).select("website_session_id", "started_at", "ended_at", "pageviews", seconds_between("started_at", "ended_at").alias("duration_seconds"))


SESSIONIZE_PAGEVIEWS_SQL = """
WITH v AS (SELECT DISTINCT website_pageview_id, website_session_id, created_at FROM website_pageviews),
g AS (SELECT *, CASE WHEN created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS idle
      FROM v WINDOW w AS (PARTITION BY website_session_id ORDER BY created_at)),
s AS (SELECT *, SUM(idle) OVER (PARTITION BY website_session_id ORDER BY created_at) AS stretch FROM g)
SELECT website_session_id, MIN(created_at) AS started_at, MAX(created_at) AS ended_at, CAST(COUNT(*) AS BIGINT) AS pageviews,
       CAST((epoch_us(MAX(created_at)) - epoch_us(MIN(created_at))) // 1000000 AS BIGINT) AS duration_seconds
FROM s GROUP BY website_session_id, stretch
"""
