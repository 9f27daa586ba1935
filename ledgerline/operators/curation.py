"""Sorting raw rows into clean ones and ones to set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOUND = "sound"


def with_outcomes(df: DataFrame, key: str, references: list[tuple[str, DataFrame]]) -> DataFrame:
    """``df`` with an ``outcome``: the first fault of each row, or 'sound'.

    'null_key': the row's key is missing. 'conflict': a different row has the same
    key. 'broken_link': one of its ``references`` is missing or has no match; each
    is a column and a table whose only column holds the known values, repeated or not.
    Copies of a row share its outcome.

    Whether a key has different rows shows in its smallest and largest row, which
    Spark finds before the shuffle, however often the key repeats.
    """
    row = F.struct(*df.columns)
    keys = df.where(F.col(key).isNotNull()).groupBy(key).agg((~F.min(row).eqNullSafe(F.max(row))).alias("_conflict"))
    judged = df.join(keys, key, "left")
    broken: Column = F.lit(False)
    for i, (column, known) in enumerate(references):
        values = known.toDF(f"_known_{i}").distinct()
        judged = judged.join(values, F.col(column) == F.col(f"_known_{i}"), "left")
        broken = broken | F.col(f"_known_{i}").isNull()
    outcome = F.when(F.col(key).isNull(), "null_key").when(F.col("_conflict"), "conflict").when(broken, "broken_link").otherwise(SOUND)
    return judged.select(*df.columns, outcome.alias("outcome"))
