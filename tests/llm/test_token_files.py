"""Tokens come back from their files as the tokenizer gave them, wherever reading starts."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerline.llm import queries, token_files
from tests.llm import cases


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _ids(vocabulary, texts, end_id=1):
    coded = Tokenizer.from_file(vocabulary).encode_batch([text or "" for text in texts], add_special_tokens=False)
    return [np.array([*x.ids, end_id], "<u4") for x in coded]


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=1500), st.data())
def test_any_range_of_any_ids(ids, data):
    ids = np.array(ids, np.uint32)
    file = token_files.TokenFile(token_files.encode_file(ids, np.array([len(ids)]), np.array([7]), 0) + b"\n")
    start, end = sorted(data.draw(st.tuples(*[st.integers(0, len(ids))] * 2)))
    assert len(file) == len(ids) and file.names.tolist() == [7]
    assert np.array_equal(file.read(start, end), ids[start:end])
    assert all(file[i] == ids[i] for i in range(start, min(end, start + 5)))


def test_whole_table(spark, sf001, vocabulary):
    rows = queries.read(spark, sf001, "documents").select("doc_id", "text").orderBy("doc_id").collect()
    start, expected = 0, []
    for row, ids in zip(rows, _ids(vocabulary, [row.text for row in rows])):
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.token_positions(spark, sf001).collect())) == expected


def test_odd_rows_over_several_files(spark, vocabulary, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 50)
    monkeypatch.setattr(token_files, "KNOWN_BYTES", 1000)  # forget known words often
    texts = ["<|endoftext|>", "a<|endoftext|>b c", "it's I'LL we'll''s", "x\u0085y\u001cz ᠎ ​ w", "é ́x ½ Ⅷ ٣ ΣΑΣ", "a b" * 3]
    docs = cases.odd_documents(spark).unionByName(cases.documents(spark, texts, clash=True))
    token_files.write_token_files(docs, vocabulary, f"{scratch}/ids", end_id=1)
    found = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    assert [row.doc_id for row in found] == sorted((row.doc_id for row in docs.collect()), key=lambda x: -1 if x is None else x)
    assert [row.start for row in found] == np.cumsum([0, *(len(row.ids) // 4 for row in found)])[:-1].tolist()
    expected = zip((row.doc_id for row in docs.collect()), _ids(vocabulary, [row.text for row in docs.collect()]))
    assert sorted(((row.doc_id, bytes(row.ids)) for row in found), key=repr) == sorted(((i, ids.tobytes()) for i, ids in expected), key=repr)


def test_plain_words_need_the_model_alone(vocabulary):
    """Made-up words of Latin letters with punctuation skip the tokenizer's slow steps and get its ids."""
    with open(vocabulary, encoding="utf-8") as file:
        words = token_files.WordIds(file.read())
    texts = ["Rehain.%%% UND andanoue", "\u00c9t\u00e9, na\u00efve! Stra\u00dfe \u00c5ngstr\u00f6m", "... a, \u00ff&"]
    words.encode(b"")
    words._tokenizer = object()
    assert [words.encode(text.encode()) for text in texts] == [ids[:-1].tobytes() for ids in _ids(vocabulary, texts)]


def test_empty_table(spark, vocabulary, scratch):
    token_files.write_token_files(cases.documents(spark, []), vocabulary, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
