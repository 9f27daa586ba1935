"""Streaming reads of the raw tables, and small helpers for per-batch state.

A raw dataset is either a folder of Parquet part files or a single Parquet
file. Spark's file stream source watches folders; a single file is matched
through a one-name glob with its folder as ``basePath``, so both layouts
stream the same way. New files dropped into a dataset folder are picked up
by the next micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.sources.raw import path_exists, table_path


def _single_name_glob(path: str) -> str:
    """A glob that matches exactly ``path`` (its last character as a class)."""
    return f"{path[:-1]}[{path[-1]}]"


def file_stream(spark: SparkSession, base: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one raw dataset of ``base``, with the schema of its current files."""
    path = table_path(base, table)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("basePath", base.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_single_name_glob(path.rstrip("/")))


def folder_stream(spark: SparkSession, folder: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet at ``path`` with a fixed schema; an empty frame if nothing is there yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_batch_partition(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` replacing only the partitions it holds.

    Each micro-batch writes under its own ``batch_id`` partition, so a batch
    that is run again after a failure replaces exactly what its earlier
    attempt wrote, and nothing is counted twice.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_by).parquet(path)


def state_path(root: str, name: str) -> str:
    """A named sub-folder of a job's state folder."""
    return f"{root.rstrip('/')}/{name}"
