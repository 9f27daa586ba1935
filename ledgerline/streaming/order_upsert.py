"""A current-state orders table kept by upserting arriving order rows by ``order_id``.

Each micro-batch appends its keyed rows to a version log under its own
``batch_id`` (so a rerun after a failure replaces, never duplicates, them).
The current state of an order is its newest version: the row from the
latest batch, and within one batch the row that arrived last: the one in the
newest file, and there the one furthest down.
Reading the current state is one distributed ``groupBy(order_id)`` with
``max_by``, partially aggregated on the map side; :func:`compact` stores
it as a table so readers need not scan the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from ledgerline.sources.sinks import CatalogTarget
from ledgerline.streaming.sources import read_or_empty, state_path, write_batch_partition

ORDER_KEY = "order_id"
ARRIVAL = "_arrival"
ARRIVAL_TYPE = StructType().add("time", TimestampType()).add("file", StringType()).add("row", LongType())


def apply_batch(batch: DataFrame, batch_id: int, state: str) -> None:
    """Append one micro-batch's keyed order rows to the version log.

    Rows of a batch without an ``_arrival`` column arrived in their own order.
    """
    if ARRIVAL not in batch.columns:
        place = F.struct(F.lit(None), F.lit(None), F.monotonically_increasing_id())
        batch = batch.withColumn(ARRIVAL, place.cast(ARRIVAL_TYPE))
    keyed = batch.where(F.col(ORDER_KEY).isNotNull()) \
        .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    write_batch_partition(keyed, state_path(state, "versions"), ["batch_id"])


def start(stream: DataFrame, state: str, checkpoint: str, available_now: bool = True):
    """Start upserting a file stream of orders; return the query."""
    arrival = F.struct("_metadata.file_modification_time", "_metadata.file_path",
                       "_metadata.row_index").cast(ARRIVAL_TYPE)
    writer = stream.select("*", arrival.alias(ARRIVAL)).writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, state))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_orders(spark: SparkSession, state: str, schema: StructType) -> DataFrame:
    """One row per ``order_id``: its newest version, in the source's columns."""
    log_schema = StructType(schema.fields).add(ARRIVAL, ARRIVAL_TYPE).add("batch_id", LongType())
    versions = read_or_empty(spark, state_path(state, "versions"), log_schema)
    columns = schema.fieldNames()
    newest = versions.groupBy(ORDER_KEY).agg(
        F.max_by(F.struct(*columns), F.struct("batch_id", ARRIVAL)).alias("row"))
    return newest.select("row.*")


def compact(spark: SparkSession, state: str, schema: StructType, target: CatalogTarget,
            table: str = "orders_current") -> DataFrame:
    """Store the current state as a table (swapped in once written) and read it back."""
    target.replace(current_orders(spark, state, schema), table)
    return target.read(table)
