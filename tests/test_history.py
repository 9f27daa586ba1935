"""Row histories on made-up snapshots."""

import datetime as dt

import pytest

from ledgerline.plans.replication import fresh_target
from ledgerline.sources.history import RowHistory

SCHEMA = "id long, price double"
DAYS = [dt.date(2025, 1, day) for day in (1, 2, 3, 4)]
SNAPSHOTS = [[(1, 1.0), (1, 1.0), (None, None)], [(1, 2.0), (None, None)], [(1, 1.0), (2, 5.0)], [(2, 5.0)]]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_every_state_can_be_read_back(spark):
    history = RowHistory(fresh_target(spark, "t_history"), "t")
    for day, rows in zip(DAYS, SNAPSHOTS):
        history.apply(spark.createDataFrame(rows, SCHEMA), day)
        once = _rows(history.read())
        history.apply(spark.createDataFrame(rows, SCHEMA), day)
        assert _rows(history.read()) == once
    for day, rows in zip(DAYS, SNAPSHOTS):
        assert _rows(history.as_of(day)) == sorted(set(rows), key=str)
    assert once == sorted([(DAYS[0], DAYS[1], 1, 1.0), (DAYS[2], DAYS[3], 1, 1.0), (DAYS[1], DAYS[2], 1, 2.0),
                           (DAYS[0], DAYS[2], None, None), (DAYS[2], None, 2, 5.0)], key=str)
    with pytest.raises(ValueError):
        history.apply(spark.createDataFrame(SNAPSHOTS[0], SCHEMA), DAYS[0])


def test_a_corrected_snapshot_replaces_the_latest(spark):
    history = RowHistory(fresh_target(spark, "t_history"), "t")
    history.apply(spark.createDataFrame([(1, 1.0), (2, 2.0)], SCHEMA), DAYS[0])
    history.apply(spark.createDataFrame([(3, 3.0)], SCHEMA), DAYS[1])
    history.apply(spark.createDataFrame([(1, 1.0), (4, 4.0)], SCHEMA), DAYS[1])
    assert _rows(history.read()) == sorted([(DAYS[0], None, 1, 1.0), (DAYS[0], DAYS[1], 2, 2.0), (DAYS[1], None, 4, 4.0)], key=str)
