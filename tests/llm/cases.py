"""Small document tables, made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Names that the operators use for columns of their own.
CLASHING = ["id", "item", "text_key", "row", "hits", "items", "tile", "leader", "key", "_key", "_gone", "_id", "low", "tokens", "host", "n"]


def words(seed: int, n: int) -> list[str]:
    """``n`` invented words."""
    draw = random.Random(seed)
    return ["".join(draw.choice(["ba", "do", "mi", "ré", "Tu", "zo", "ke", "li"]) for _ in range(draw.randint(1, 4))) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Null, empty, blank, without letters, very long, repeated, with odd characters."""
    return [None, "", "   \n\t ", "?!? ... 123", "one", "One  TWO\tthree", "naïve \u00a0 \u3000 word\u2028s", "\n\n\n", "a" * 70_000,
            " ".join(words(1, 60_000)), "😀😀 e\u0301 \x00 \x0b x", *["same words in the same order here"] * 3]


def documents(spark, texts: list[str | None], clash: bool = False, langs: list[str | None] | None = None):
    """A documents table with ids 0, 1, 2 ...; ``clash`` adds columns named like the operators' own."""
    rows = [(i, text, langs[i] if langs else "en", f"src{i % 3}", len(text or "")) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    return docs.selectExpr("*", *[f"'x' AS `{name}`" for name in CLASHING]) if clash else docs


def odd_documents(spark, clash: bool = True):
    """The odd texts, with a null id, a repeated id and a repeated row on top."""
    texts = odd_texts()
    docs = documents(spark, texts, clash)
    more = documents(spark, ["text without an id, long enough for a window of ten words", "one", "one"], clash)
    more = more.selectExpr("CASE doc_id WHEN 0 THEN NULL ELSE 4L END AS doc_id", *[f"`{c}`" for c in more.columns[1:]])
    return docs.unionByName(more)
