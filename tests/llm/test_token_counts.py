"""Token counts equal those of the tokenizer itself."""

import os

import pytest
from tokenizers import Tokenizer

from ledgerline.llm import queries, tokens
from tests.llm import cases


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _expected(vocabulary, rows):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    counts = [len(x) for x in tokenizer.encode_batch([text or "" for _, text in rows], add_special_tokens=False)]
    return sorted(((i, len((text or "").encode()), n, n > 512) for (i, text), n in zip(rows, counts)), key=repr)


def test_whole_table(spark, sf001, vocabulary):
    rows = [tuple(r) for r in queries.read(spark, sf001, "documents").select("doc_id", "text").collect()]
    assert sorted(map(tuple, queries.token_counts(spark, sf001).collect()), key=repr) == _expected(vocabulary, rows)


def test_odd_texts(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "KEPT", 5)  # forget known pieces often
    texts = ["<|endoftext|>", "a<|endoftext|> b  c<|endoftext|>", "  x   y \n\n z\t", "it's I'LL we'll''s", "x\u0085y\u001cz \u180e \u200b", "é e\u0301 ½ Ⅷ ٣",
             "<|endoftext", "a  ", "\u00a0\u00a0b", "\r\n\r\n c"]
    docs = cases.odd_documents(spark).unionByName(cases.documents(spark, texts, clash=True))
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, tokens.count_tokens(docs, vocabulary).collect()), key=repr) == _expected(vocabulary, rows)


def test_empty_table(spark, vocabulary):
    assert tokens.count_tokens(cases.documents(spark, []), vocabulary).count() == 0
