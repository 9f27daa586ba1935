"""Every former version of a table's rows, kept over successive full snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.catalog import quote
from ledgerline.sources.sinks import CatalogTarget
from ledgerline.sources.synced import NO_LABEL, SyncedTable

FROM, TO = "valid_from", "valid_to"


class RowHistory:
    """A catalog table with one row per distinct row and unbroken run of snapshots that held it.

    ``valid_from`` is the date of the run's first snapshot, ``valid_to`` that of the
    first one without the row, or NULL. Whole rows are compared, NULL equal to
    NULL, since keys may be missing, repeated or restated.

    The table is stored in parts by ``valid_to``. A new snapshot is compared with
    the present rows only; it writes these and the rows that it ends. What ended
    before is neither read nor written again.
    """

    def __init__(self, target: CatalogTarget, name: str):
        self.target, self.name = target, name
        self.table = SyncedTable(target, name, F.col(TO))

    def read(self) -> DataFrame:
        return self.table.read()

    def as_of(self, date: dt.date) -> DataFrame:
        """The distinct rows of the table as the snapshot of that date, or the last one before it, held them."""
        return self.read().where((F.col(FROM) <= F.lit(date)) & (F.col(TO).isNull() | (F.col(TO) > F.lit(date)))).drop(FROM, TO)

    def last_change(self) -> dt.date | None:
        """Date of the latest snapshot that changed something."""
        return self.read().agg(F.greatest(F.max(FROM), F.max(TO))).first()[0]

    def apply(self, snapshot: DataFrame, date: dt.date) -> None:
        """Add a full snapshot, which must not be older than the last change.

        The latest snapshot can be applied again, also a corrected one or after a
        run that broke off: what it had changed is first taken back.
        """
        dated = snapshot.select(F.lit(None).cast("date").alias(FROM), F.lit(None).cast("date").alias(TO), "*")
        if not self.target.exists(self.name):
            self.table.create(dated.limit(0))
        last = self.last_change()
        if last and date < last:
            raise ValueError(f"snapshot of {date} is older than the last change, of {last}")
        parts = [str(date), NO_LABEL]  # rows that end are stored before they leave the present ones
        before = self.table.read_parts(parts).where(F.col(FROM) < F.lit(date))
        both = before.withColumn("_held", F.lit(False)).unionByName(dated.withColumn("_held", F.lit(True)))
        rows = both.groupBy(*map(quote, snapshot.columns)).agg(F.max(FROM).alias(FROM), F.max("_held").alias("_held"))
        self.table.replace_parts(rows.select(
            F.coalesce(FROM, F.lit(date)).alias(FROM), F.when(~F.col("_held"), F.lit(date)).alias(TO), *map(quote, snapshot.columns)), parts)
