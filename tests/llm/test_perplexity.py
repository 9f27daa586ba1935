"""Language-model scores: counts and base scores exactly, the model by held-out gain."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import perplexity, queries
from tests.llm import cases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
END = object()


def _expected(rows, train):
    texts = [(i, [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), END]) for i, text in rows]
    counts = Counter(t for i, own in texts if train(i) for t in own)
    total = sum(counts.values())
    return {i: (len(own), sum(counts[t] > 0 for t in own), total,
                sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)) for i, own in texts}


def _same(got, expected):
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens) for r in got} == {i: x[:3] for i, x in expected.items()}
    for r in got:
        assert r.base_score == pytest.approx(expected[r.doc_id][3], rel=1e-9)


def test_whole_table(spark, sf001):
    rows = [tuple(r) for r in queries.read(spark, sf001, "documents").select("doc_id", "text").collect()]
    got = queries.document_scores(spark, sf001).collect()
    _same(got, _expected(rows, lambda i: zlib.crc32(str(i).encode()) % 5 != 1))
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1) for r in got)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 0.97


def test_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "RANGE_BYTES", 1 << 16)
    monkeypatch.setattr(perplexity, "CHUNK_BYTES", 1 << 16)
    texts = cases.odd_texts()
    got = perplexity.score_texts(cases.documents(spark, texts, clash=True), F.col("doc_id") % 3 != 1).collect()
    _same(got, _expected(enumerate(texts), lambda i: i % 3 != 1))
    assert all(math.isfinite(r.score) for r in got)


def test_without_training_or_rows(spark):
    docs = cases.odd_documents(spark)
    rows = perplexity.score_texts(docs, F.lit(False)).collect()
    assert len(rows) == docs.count() and all(r.n_known == r.train_tokens == 0 and math.isfinite(r.score) for r in rows)
    assert perplexity.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_weights_follow_the_better_estimate():
    # In bucket 3 words follow their bigrams, in bucket 5 they follow word shares.
    bins = np.array([[3, 80, 8, 500], [5, 24, -1, 500]])
    weights = perplexity.fit_weights(bins, 1e-4)
    assert np.allclose(weights.sum(axis=1), 1) and (weights >= 0).all()
    assert weights[3].argmax() == 2 and weights[5].argmax() == 1


def test_word_order_counts(spark):
    texts = [" ".join(["red green blue"] * 30)] * 40 + ["red green blue red green blue", "blue green red blue green red"]
    rows = {r.doc_id: r for r in perplexity.score_texts(cases.documents(spark, texts), F.col("doc_id") < 40).collect()}
    assert rows[40].score > rows[41].score + 3
    assert rows[40].base_score == pytest.approx(rows[41].base_score)


def test_packed_hashes_come_back():
    hashes = np.array([0, 1, 255, 1 << 40, (1 << 64) - 1], np.uint64)
    assert (perplexity._unpack(perplexity._pack(hashes)) == hashes).all()


def test_tasks_get_few_chunks(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "RANGE_BYTES", 10_000)
    texts = [" ".join(cases.words(i, 1000)) for i in range(10)]
    scores = perplexity.score_texts(cases.documents(spark, texts), F.lit(True))
    assert scores.rdd.getNumPartitions() > 2 * sum(len(text.encode()) for text in texts) / perplexity.RANGE_BYTES
    assert scores.count() == len(texts)


def test_counts_name_the_chunks_that_tune():
    """The weights are fitted on the counts of these chunks alone, so no others need to move."""
    keys, counts = perplexity._pack(np.array([2, 5], np.uint64)).tobytes(), np.array([3, 1], np.uint32).tobytes()
    found = perplexity._answer(pa.table({"part": pa.array([0, 0], pa.int32()), "chunk": [7, 8], "tune": [False, True], "keys": [keys] * 2, "counts": [counts] * 2}))
    assert list(zip(found["chunk"].to_pylist(), found["tune"].to_pylist())) == [(7, False), (8, True), (None, None)]
