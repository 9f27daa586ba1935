"""Ranked search against a search that scores every document."""

import math
import re
from collections import Counter

import pytest

from ledgerline.llm import queries, ranking
from tests.llm import cases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def _expected(docs, items, k):
    own = [(i, Counter(_words(text))) for i, text in docs]
    n_docs, total = sum(1 for _, words in own if words), sum(words.total() for _, words in own)
    shared = Counter(word for _, words in own for word in words)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(_words(text))
    rows = []
    for item, terms in wanted.items():
        scores = []
        for i, words in own:
            m = 50 + 50 * words.total() * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * shared[t] + 1))) * (10**9 * words[t] // (1000 * words[t] + 20 * m))
                        for t in terms if t in words)
            scores.append((-score, -1 if i is None else i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return sorted(rows, key=repr)


def _found(df):
    return sorted(((a, b, -1 if c is None else c, d) for a, b, c, d in df.collect()), key=repr)


@pytest.mark.parametrize("first_read", [2, 256])
def test_whole_table(spark, sf001, monkeypatch, first_read):
    monkeypatch.setattr(ranking, "FIRST_READ", first_read)
    docs = [tuple(r) for r in queries.read(spark, sf001, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in queries.read(spark, sf001, "benchmark").select("item_id", "text").collect()]
    assert _found(queries.search_results(spark, sf001)) == _expected(docs, items, 50)


def test_odd_rows_in_blocks_and_parts(spark, monkeypatch):
    docs = cases.odd_documents(spark).unionByName(cases.documents(spark, [" ".join(cases.words(i, 30)) for i in range(60)] * 2, clash=True))
    items = [(1, " ".join(cases.words(3, 12))), (2, "words"), (2, "Same ORDER"), (3, None), (4, "?"), (None, "one two"), (5, "unknownword")]
    table = spark.createDataFrame([(*x, "y") for x in items], "item_id long, text string, id string")
    expected = _expected([tuple(r) for r in docs.select("doc_id", "text").collect()], items, 7)
    for queries_at_once, block in ((1 << 24, 1 << 22), (40, 300)):
        monkeypatch.setattr(ranking, "QUERY_BYTES", queries_at_once)
        monkeypatch.setattr(ranking, "BLOCK_ENTRIES", block)
        monkeypatch.setattr(ranking, "FIRST_READ", 1)
        assert _found(ranking.search(docs, table, 7)) == expected


def test_empty_tables(spark):
    docs, items = cases.documents(spark, ["some words"]), spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert ranking.search(docs.limit(0), items, 5).count() == 0
    assert ranking.search(docs, items.limit(0), 5).count() == 0
    assert [tuple(r) for r in ranking.search(docs, items, 5).collect()][0][:3] == (1, 1, 0)
