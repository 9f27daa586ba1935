"""Items that share a key, against a plain dictionary."""

import numpy as np
import pytest

from ledgerline.llm import postings


def _keys(batch):
    return batch.column("item").to_numpy().view(np.uint64), np.arange(len(batch)).repeat(3), np.stack(
        [batch.column(c).to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) for c in "abc"], axis=1).ravel()


@pytest.mark.parametrize("pack", [7, 1 << 20])
def test_shared_keys(spark, monkeypatch, pack):
    """A third of all rows share one key; others have partners far away, or none."""
    monkeypatch.setattr(postings, "PACK_KEYS", pack)
    monkeypatch.setattr(postings, "RANGE_KEYS", 100)
    monkeypatch.setattr(postings, "COMMON", 3)
    df = spark.range(900).selectExpr("id AS item", "if(id % 3 = 0, 1, id + 10) AS a", "2000 + id % 450 AS b", "5000 + id % 450 AS c").repartition(5)
    found, expected = {}, {}
    for row in postings.shared_keys(df, _keys, 2700).collect():
        found.setdefault(row.tile, []).append(row["item"])
    for row in df.collect():
        for key in (row.a, row.b, row.c):
            expected.setdefault(key, []).append(row["item"])
    assert sorted(tuple(sorted(own)) for own in found.values()) == sorted({tuple(sorted(own)) for own in expected.values() if len(own) > 1})
