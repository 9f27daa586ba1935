"""Running totals within groups of any size, and over whole tables.

A window over a whole group sorts all of its rows in one task, which a customer
with a third of all orders would fill. Here a group is cut into time slots. Rows
are totalled within their slot, and each slot adds the total of the slots before
it, of which a group has only as many as the time span holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import require_checkpoint_root

_TOTALS = {
    "sum": (F.sum, lambda before, own: F.coalesce(before, F.lit(0)) + own),
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
}


def with_running_totals(df: DataFrame, keys: list[str], time: str, order: list[Column | str],
                        totals: dict[str, tuple[str, Column]], slot: str = "1 hour") -> DataFrame:
    """``df`` with a column for each of ``totals``, over the group's rows up to the present one.

    ``order`` sorts the rows of a group and must begin with ``time``. ``totals``
    maps a name to "sum", "min" or "max" and the values to total. Keys must not be
    NULL; rows without a time are left out.
    """
    slotted = df.withColumn("_slot", F.window(time, slot)["start"])
    for name, (_, value) in totals.items():
        slotted = slotted.withColumn(f"_{name}", value)
    inside = Window.partitionBy(*keys, "_slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slotted.groupBy(*keys, "_slot").agg(*[_TOTALS[kind][0](f"_{name}").alias(f"_{name}") for name, (kind, _) in totals.items()])
    before = slots.select(*keys, "_slot", *[_TOTALS[kind][0](f"_{name}").over(earlier).alias(f"_before_{name}") for name, (kind, _) in totals.items()])
    own = slotted.select(*df.columns, "_slot", *[_TOTALS[kind][0](f"_{name}").over(inside).alias(f"_own_{name}") for name, (kind, _) in totals.items()])
    return own.join(before, [*keys, "_slot"]).select(
        *df.columns, *[_TOTALS[kind][1](F.col(f"_before_{name}"), F.col(f"_own_{name}")).alias(name) for name, (kind, _) in totals.items()])


def with_overall_totals(df: DataFrame, order: list[Column | str], totals: dict[str, Column]) -> DataFrame:
    """``df`` with a running sum for each of ``totals``, over all rows up to the present one.

    The rows are cut into ranges of ``order``, each with a share of them, and
    totalled there; a range then adds the sum of those before it. Only those
    sums, one row per range, are ever seen together. The ranges are stored once,
    as a repeated run could cut them elsewhere.
    """
    spark = df.sparkSession
    require_checkpoint_root(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = df.withColumns({f"_{name}": value for name, value in totals.items()}) \
        .repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = cut.groupBy("_range").agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in totals])
    before = sums.select("_range", *[F.sum(f"_{name}").over(earlier).alias(f"_before_{name}") for name in totals])
    own = cut.select(*df.columns, "_range", *[F.sum(f"_{name}").over(inside).alias(f"_own_{name}") for name in totals])
    return own.join(F.broadcast(before), "_range").select(
        *df.columns, *[(F.coalesce(f"_before_{name}", F.lit(0)) + F.col(f"_own_{name}")).alias(name) for name in totals])
