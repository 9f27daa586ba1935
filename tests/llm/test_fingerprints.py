"""Fingerprints: equal for equal texts, alike for edited ones."""

from pyspark.sql import functions as F

from ledgerline.llm import fingerprints, queries
from tests.llm import cases


def test_likeness_tells_edits_from_other_texts(spark, sf001):
    """Made-up edits: the last quarter of a text is cut off, or its words are turned around."""
    docs = queries.read(spark, sf001, "documents").where("length(text) >= 400").select(
        "doc_id", "text", F.expr("left(text, length(text) * 3 div 4)").alias("cut"), F.expr("reverse(text)").alias("other"))
    rows = fingerprints.compare_texts(docs, "text", ["cut", "other"]).collect()
    assert all(0 <= x <= 1 for r in rows for x in (r.near_cut, r.near_other))
    assert sum(r.near_cut > 0.4 for r in rows) >= 0.97 * len(rows)
    assert sum(r.near_other < 0.3 for r in rows) >= 0.97 * len(rows)


def test_equal_texts_and_odd_rows(spark):
    docs = cases.odd_documents(spark).withColumn("other", F.lit(None).cast("string"))
    found = fingerprints.compare_texts(docs, "text", ["other"])
    assert found.columns == [*(c for c in docs.columns if c not in ("text", "other")), "fingerprint", "other_fingerprint", "near_other"]
    rows, prints = found.collect(), {}
    assert len(rows) == docs.count() and all(r.near_other == (r.fingerprint == "") for r in rows)
    for r in rows:
        if r.doc_id is not None and r.doc_id > 10:
            prints.setdefault(r.fingerprint, []).append(r.doc_id)
    assert sorted(map(sorted, prints.values())) == [[11, 12, 13]]
    assert fingerprints.compare_texts(docs.limit(0)).count() == 0


def test_comparing_fingerprints():
    text = " ".join(cases.words(3, 800))
    first = fingerprints.fingerprint(text)
    assert fingerprints.likeness(first, first) == 1
    assert fingerprints.likeness(first, fingerprints.fingerprint(text[:3000])) > 0.5
    assert fingerprints.likeness(first, fingerprints.fingerprint(" ".join(cases.words(4, 800)))) < 0.3
    assert fingerprints.likeness("", "") == 1 and fingerprints.likeness("", first) == 0
