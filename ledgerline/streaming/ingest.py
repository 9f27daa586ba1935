"""Exactly-once ingestion of a streamed table into a Parquet target.

The file sink records every committed micro-batch in the target's
``_spark_metadata`` log and the query's progress in its checkpoint folder;
a restart after a stop at any point replays only the unfinished batch, and
readers of the target see only committed files. Nothing is filtered or
changed, so the target equals the source as a bag of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def ingest_to_table(stream: DataFrame, target_path: str, checkpoint: str,
                    available_now: bool = True, name: str | None = None):
    """Start appending ``stream`` to Parquet at ``target_path``; return the query.

    With ``available_now`` the query processes everything present and
    stops; otherwise it keeps running with the default trigger.
    """
    writer = stream.writeStream.format("parquet").outputMode("append") \
        .option("path", target_path).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_target(stream: DataFrame, target_path: str) -> DataFrame:
    """The target as committed so far (the sink's log decides which files count)."""
    return stream.sparkSession.read.parquet(target_path)
