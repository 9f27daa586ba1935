"""Forecasts of monthly sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expressions import month_start

LEVEL_MONTHS = 12  # months that tell how much a product sells
TREND_MONTHS = 24  # months that tell how the store grows, and each calendar month's share
SEASON_WEIGHT = 100.0  # sales in a calendar month at which its own share counts as much as none


def demand_forecast(stg_items: DataFrame, cutoff: dt.date, months: int = 3) -> DataFrame:
    """Expected lines sold per product in each of the ``months`` that start at ``cutoff``.

    Few products sell enough for a trend of their own. So growth and seasons come
    from all products that were on sale throughout ``TREND_MONTHS``, and each
    product adds its level: its sales of the last ``LEVEL_MONTHS`` against the
    growth in that time. The month in which a product was launched is left out if
    later ones are there. Only lines before the cutoff matter, and every product
    among them has a row for each month.
    """
    until = F.lit(cutoff).cast("timestamp_ntz")
    age = F.months_between(F.lit(cutoff), month_start("created_at")).cast("int")  # 1 for the last month before the cutoff
    sales = stg_items.where(F.col("product_id").isNotNull() & (F.col("created_at") < until)) \
        .select("product_id", age.alias("age"), "order_item_id").distinct().groupBy("product_id", "age").agg(F.count("*").alias("lines"))
    since = sales.groupBy("product_id").agg(F.max("age").alias("since"))

    # Growth: the slope of the logarithm of all sales, from one row per month.
    lasting = sales.join(since.where(F.col("since") >= TREND_MONTHS), "product_id").where(F.col("age") <= TREND_MONTHS)
    totals = lasting.groupBy("age").agg(F.sum("lines").cast("double").alias("lines"))
    growth, height = totals.agg(-F.regr_slope(F.log("lines"), "age"), F.regr_intercept(F.log("lines"), "age")).first()
    growth, height = growth or 0.0, height or 0.0
    usual = F.exp(F.lit(height) - growth * F.col("age"))
    season = totals.groupBy(F.pmod(-F.col("age"), F.lit(12)).alias("season")).agg(
        ((F.sum("lines") + SEASON_WEIGHT) / (F.sum(usual) + SEASON_WEIGHT)).alias("factor"))

    # Level: sales for each unit of growth since the product's first full month.
    first = F.least(F.greatest(F.col("since") - 1, F.lit(1)), F.lit(LEVEL_MONTHS))
    weight = F.aggregate(F.sequence(F.lit(1), F.col("first")), F.lit(0.0), lambda total, i: total + F.exp(-growth * i))
    level = sales.join(since.withColumn("first", first), "product_id").groupBy("product_id", "first") \
        .agg(F.coalesce(F.sum(F.when(F.col("age") <= F.col("first"), F.col("lines"))), F.lit(0)).alias("lines")) \
        .select("product_id", (F.col("lines") / weight).alias("level"))
    ahead = level.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))).withColumn("season", F.pmod("ahead", F.lit(12)))
    return ahead.join(season, "season", "left").select(
        "product_id", F.add_months(F.lit(cutoff), F.col("ahead")).alias("month"),
        (F.col("level") * F.exp(growth * F.col("ahead")) * F.coalesce("factor", F.lit(1.0))).alias("forecast_lines"))
