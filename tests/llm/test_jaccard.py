"""Groups of similar documents against a comparison of all pairs."""

import random
import re

import pytest

from ledgerline.llm import jaccard, queries
from tests.llm import cases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _shingles(text, n):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def _expected(rows, words, percent):
    """(id, set size, lowest id of the group) for distinct ids."""
    sets = [(i, _shingles(text, words)) for i, text in sorted(rows)]
    group = {i: i for i, _ in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    postings = {}
    for i, own in sets:
        shared = {}
        for gram in own:
            for other, size in postings.setdefault(gram, []):
                shared[other, size] = shared.get((other, size), 0) + 1
            postings[gram].append((i, len(own)))
        for (other, size), n in shared.items():
            if 100 * n >= percent * (size + len(own) - n):
                a, b = sorted((find(i), find(other)))
                group[b] = a
    return sorted((i, len(own), find(i)) for i, own in sets)


def _near_copies(seed, copies):
    """Copies of a text in which some words change, near and at the threshold."""
    draw, text = random.Random(seed), cases.words(seed, 120)
    for i in range(copies):
        own = list(text)
        for _ in range(i % 5):
            own[draw.randrange(len(own))] = f"new{draw.random()}"
        yield " ".join(own)


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_made_groups(spark, words, percent):
    texts = cases.odd_texts() + [x for seed in range(12) for x in _near_copies(seed, 14)] + [f"{i} b c" for i in range(9)]
    docs = cases.documents(spark, texts, clash=True)
    got = sorted(map(tuple, jaccard.similar_documents(docs, words, percent).collect()))
    assert got == _expected(enumerate(texts), words, percent)


def test_whole_table(spark, sf001):
    rows = [tuple(r) for r in queries.read(spark, sf001, "documents").select("doc_id", "text").collect()]
    assert sorted(map(tuple, queries.document_groups(spark, sf001).collect())) == _expected(rows, 4, 85)


def test_odd_rows(spark):
    docs = cases.odd_documents(spark)
    rows = jaccard.similar_documents(docs).collect()
    assert len(rows) == docs.count()
    assert {r.component_id for r in rows if r.n_shingles == 1 and r.doc_id == 4} == {4}
    assert jaccard.similar_documents(docs.limit(0)).count() == 0
    assert jaccard.similar_documents(docs.where("text is null")).collect()[0].n_shingles == 0
