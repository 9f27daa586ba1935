"""Spelling variants against a comparison of all words."""

import re
from collections import Counter

import pytest

from ledgerline.llm import queries, spelling
from tests.llm import cases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_apart(a, b):
    """Whether one inserted, deleted or replaced character makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[at + (len(a) == len(b)):] == b[at + 1:]


def expected(texts, min_letters=6, min_count=5, ratio=5):
    counts = Counter(word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(LOWER)))
    words = {word: n for word, n in counts.items() if len(word) >= min_letters and n >= min_count}
    keys = {}  # words one apart share a key: the word, or the word with one character taken out
    for word in words:
        for key in {word, *(word[:i] + word[i + 1:] for i in range(len(word)))}:
            keys.setdefault(key, set()).add(word)
    forms, near = {}, {}
    for word in words:
        others = {x for key in {word, *(word[:i] + word[i + 1:] for i in range(len(word)))} for x in keys[key] if one_apart(word, x)}
        best = min(others, key=lambda x: (-words[x], x), default=None)
        near[word], forms[word] = len(others), best if best and words[best] >= ratio * words[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return sorted((word, n, near[word], forms[word], words.get(forms[word]), root(word)) for word, n in words.items())


def test_whole_table(spark, sf001):
    docs = queries.read(spark, sf001, "documents")
    found = spelling.spelling_variants(docs, min_letters=4, min_count=2, ratio=2)
    assert sorted(map(tuple, found.collect())) == expected([r.text for r in docs.collect()], 4, 2, 2)


def test_chains_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PIECE_BYTES", 64)
    monkeypatch.setattr(spelling, "KEPT_WORDS", 20)
    counts = {"letters": 640, "lettres": 640, "letterz": 100, "lettérz": 20, "lettérzx": 4, "bettérzx": 1, "lettera": 5, "letterb": 5, "ÀÉÿabc": 3, "àÉÿabc": 1}
    texts = [f"{word.upper() if word.isascii() else word}一" * n for word, n in counts.items()]
    docs = cases.odd_documents(spark).unionByName(cases.documents(spark, texts, clash=True))
    found = {row.word: row for row in spelling.spelling_variants(docs, min_count=1, ratio=4).collect()}
    assert sorted(map(tuple, found.values())) == expected([r.text for r in docs.collect()], 6, 1, 4)
    assert found["bettérzx"].root == "letters" and found["lettera"].form == "letters" and found["ÀÉÿabc"].n_near == 1


def test_empty_table_and_wrong_ratio(spark):
    assert spelling.spelling_variants(cases.documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="ratio"):
        spelling.spelling_variants(cases.documents(spark, []), ratio=1)
