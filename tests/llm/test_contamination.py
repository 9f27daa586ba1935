"""Benchmark passages against a search with plain loops."""

import hashlib
import re

import pytest

from ledgerline.llm import contamination, queries
from tests.llm import cases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def _expected(docs, items, size=10):
    windows = {}
    for item, text in items:
        own = _words(text)
        n = min(size, len(own))
        for i in range(len(own) - n + 1) if n else ():
            windows.setdefault(tuple(own[i:i + n]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    rows = []
    for i, text in docs:
        own, hit, found = _words(text), set(), set()
        for n in lengths:
            for at in range(len(own) - n + 1):
                if names := windows.get(tuple(own[at:at + n])):
                    hit.update(range(at, at + n))
                    found |= names
        rows.append((i, len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(rows)


def test_whole_table(spark, sf001):
    docs = [tuple(r) for r in queries.read(spark, sf001, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in queries.read(spark, sf001, "benchmark").select("item_id", "text").collect()]
    got = sorted(map(tuple, queries.benchmark_passages(spark, sf001).collect()))
    assert got == _expected(docs, items) and any(r[5] for r in got)


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [(1, " ".join(cases.words(50, 30))), (2, " ".join(cases.words(51, 12))), (3, "two Words"), (4, None), (5, "..."), (1, "repeated item id with a few words of its own in it")]
    return items, spark.createDataFrame([(*x, "y") for x in items], "item_id long, text string, id string")


def test_odd_texts_and_split_benchmark(spark, benchmark, monkeypatch):
    items, table = benchmark
    first, second = items[0][1], items[1][1]
    texts = [*cases.odd_texts(), f"Before {first.upper()} after", " ".join(first.split()[3:14]), " ".join(first.split()[3:12]),
             ", ".join(second.split()) + " TWO words", "two", first + "\n" + second]
    docs = cases.documents(spark, texts, clash=True)
    for limit in (1 << 20, 100):
        monkeypatch.setattr(contamination, "SLICE_LIMIT", limit)
        got = [(r.row.doc_id, len(r.hits), sum(r.hits), len(r["items"])) for r in contamination.benchmark_hits(docs, table).collect()]
        assert sorted(got) == [r[:4] for r in _expected(enumerate(texts), items)]


def test_removal(spark, benchmark):
    items, table = benchmark
    passage = " ".join(items[0][1].split()[:15])
    docs = cases.documents(spark, [f"Keep this. {passage}! And this.", "clean two words", None, ""], clash=True)
    kept = contamination.decontaminate(docs, table)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3}
    cut = contamination.decontaminate(docs, table, remove="spans")
    assert {r.doc_id: r.text for r in cut.collect()} == {0: "Keep this. ! And this.", 1: "clean two words", 2: None, 3: ""}
    with pytest.raises(ValueError, match="remove"):
        contamination.decontaminate(docs, table, remove="all")


def test_empty_tables(spark, benchmark):
    docs, table = cases.odd_documents(spark), benchmark[1]
    assert contamination.decontaminate(docs, table.limit(0)).count() == docs.count()
    assert contamination.decontaminate(docs.limit(0), table).count() == 0
