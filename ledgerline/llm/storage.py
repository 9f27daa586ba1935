"""Store intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from ledgerline.session import run_folder

#: With this setting, a query's shuffle files go when it ends, and not when the driver happens to collect garbage.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, purpose: str, instead_of: DataFrame | None = None) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    ``instead_of`` is an earlier copy that nothing reads once this one is there.

    The copy ends the plan's lineage: a lost executor costs a read and not a
    new run, and values that depend on task order stay as they were written.
    """
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)
    copy = spark.read.schema(df.schema).parquet(path)
    _paths[copy] = path
    if instead_of is not None:
        drop(instead_of)
    return copy


def drop(copy: DataFrame) -> None:
    """Delete the files of what ``stored`` returned."""
    spark, path = copy.sparkSession, _paths.pop(copy)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
