"""Languages: held-out accuracy, spans of mixed texts, odd rows."""

import zlib

import pytest

from ledgerline.llm import languages, queries
from tests.llm import cases

#: Made-up sentences in words that only one of the languages has.
RED, BLUE, GREEK = "karo tikaro sakari tokira rikato. ", "munelu belumo nubelo mulenu lobemu. ", "λογος μυθος κοσμος φυσις. "


@pytest.fixture(scope="module")
def model(spark):
    texts = [RED * 30] * 5 + [BLUE * 30] * 5 + [GREEK * 30] * 5 + [None, RED]
    return languages.fit_languages(cases.documents(spark, texts, langs=["red"] * 5 + ["blue"] * 5 + ["greek"] * 5 + ["red", None]))


def test_held_out_accuracy(spark, sf001):
    docs = {r.doc_id: r for r in queries.read(spark, sf001, "documents").collect()}
    rows = queries.document_languages(spark, sf001).collect()
    assert len(rows) == len(docs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    held = [r for r in rows if r.held_out and r.lang_pred != "und" and docs[r.doc_id].lang]
    assert len(held) > 200 and sum(r.lang_pred == docs[r.doc_id].lang for r in held) >= 0.98 * len(held)


def test_mixed_text_has_spans(spark, model):
    text = RED * 3 + BLUE * 3 + "tokira " + BLUE + GREEK * 2
    row = languages.identify_languages(cases.documents(spark, [text]), model).collect()[0]
    assert [s.lang for s in row.spans] == ["red", "blue", "greek"]
    assert text[row.spans[1].start:].startswith("munelu") and text[:row.spans[1].end].endswith("lobemu")
    assert row.lang_pred == "blue" and 0 < row.score < 1


def test_odd_rows(spark, model):
    docs = cases.odd_documents(spark)
    rows = languages.identify_languages(docs, model).collect()
    assert len(rows) == docs.count()
    for r in rows:
        letters = any(c.isalpha() for c in r.row.text or "")
        assert (r.lang_pred != "und") == letters and (0 < r.score <= 1 if letters else r.score == 0)
    assert languages.identify_languages(docs.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    docs = cases.odd_documents(spark)
    empty = languages.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in languages.identify_languages(docs, empty).collect()} == {"und"}


def test_language_with_one_text_in_many_copies(spark):
    """Made-up words; the copies are most of the rows."""
    rare = "zyx wvut qrzy xwvu tyzx"
    docs = cases.documents(spark, [rare] * 3000 + [" ".join(cases.words(i, 30)) for i in range(50)], langs=["aa"] * 3000 + ["bb"] * 50)
    for sample in (1, 20):
        found = languages.identify_languages(docs.where("doc_id in (5, 3010)"), languages.fit_languages(docs, sample=sample), keep=["doc_id"])
        assert {r.row.doc_id: r.lang_pred for r in found.collect()} == {5: "aa", 3010: "bb"}
