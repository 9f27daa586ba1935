"""Rates reach the target shares, and samples follow the rates."""

from collections import Counter

import pytest

from ledgerline.llm import mixing, queries
from tests.llm import cases


def test_cells_reach_their_targets(spark):
    cells = spark.createDataFrame([("a", "x", 700), ("a", "y", 100), ("b", "x", 150), ("b", "y", 50), (None, "x", 30), ("c", "x", 9)],
                                  "source string, lang string, tokens long")
    sources = spark.createDataFrame([("a", 2.0), ("b", 1.0), (None, 1.0), ("unseen", 5.0)], "value string, share double")
    langs = spark.createDataFrame([("x", 3.0), ("y", 1.0)], "value string, share double")
    weights = {(r.source, r.lang): r.weight for r in mixing.fit_cells(cells, {"source": sources, "lang": langs}).collect()}
    total = sum(weights.values())
    share = lambda i, value: sum(w for key, w in weights.items() if key[i] == value) / total
    assert weights["c", "x"] == 0  # it has no target
    assert [share(0, s) for s in ("a", "b", None)] == pytest.approx([0.5, 0.25, 0.25], abs=2e-3)
    assert share(1, "x") == pytest.approx(0.75, abs=2e-3)


def test_weighted_sample_meets_the_targets(spark, sf001):
    docs = queries.read(spark, sf001, "documents")
    tokens, sampled = Counter(), Counter()
    for r in docs.collect():
        tokens[r.lang] += len((r.text or "").split())
    for r in queries.mixed_sample(spark, sf001).collect():
        assert r.sample_weight >= 1
        sampled[r.lang] += len((r.text or "").split()) * r.sample_weight
    raised = {lang: n ** 0.7 for lang, n in tokens.items()}
    for lang in tokens:
        assert sampled[lang] / sum(sampled.values()) == pytest.approx(raised[lang] / sum(raised.values()), abs=0.08)


def test_odd_rows(spark):
    docs = cases.odd_documents(spark)
    sample = mixing.sample_to_targets(docs, queries.balanced_dimensions())
    assert sample.columns == [*docs.columns, "sample_weight"] and 0 < sample.count() <= docs.count()
    assert mixing.sample_to_targets(docs.limit(0), queries.balanced_dimensions()).count() == 0
    assert mixing.sample_to_targets(docs.where("text is null"), queries.balanced_dimensions()).count() == 0
