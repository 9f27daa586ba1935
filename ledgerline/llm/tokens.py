"""Count the tokens of texts without building their token ids.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then splits
each of these alone. So a task counts the pieces of each distinct pre-token
once and adds them up over the pre-token frequencies of each document. No
rows move between tasks. The counts a task keeps are bounded: it starts anew
after ``KEPT`` pre-tokens, which costs time and changes no result.
"""

from __future__ import annotations

from collections import Counter
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEPT = 1_500_000

#: The pre-tokens of a byte-level BPE tokenizer; white space is Unicode's White_Space.
PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
             r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def _counter(tokenizer_json: str):
    """A function for mapInArrow: (id, n_bytes, n_tokens) for (id, text)."""

    def count(batches):
        import os

        import regex
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        find = regex.compile(PRE_TOKEN).findall
        pieces: dict[str, int] = {}
        for batch in batches:
            sizes, totals = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                parts, total = [text], 0
                if cut and any(token in text for token in special):
                    total, parts = len(cut.findall(text)), cut.split(text)
                found = Counter()
                for part in parts:
                    found.update(find(part))
                if new := [token for token in found if token not in pieces]:
                    coded = tokenizer.encode_batch_fast(new, add_special_tokens=False)
                    pieces.update(zip(new, map(len, coded)))
                totals.append(total + sum(map(mul, found.values(), map(pieces.__getitem__, found))))
                sizes.append(len(text.encode()))
                if len(pieces) > KEPT:
                    pieces.clear()
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) for each row of ``docs``.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer, read where
    the job starts. No begin or end tokens are counted; a special token's string
    inside a text is that one token. A null text counts as empty, with no tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    counted = texts.mapInArrow(_counter(tokenizer_json), f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
