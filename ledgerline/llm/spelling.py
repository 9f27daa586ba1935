"""Group the spelling variants of words.

Each letter stands for one of a few symbols, so words are written in a reduced
alphabet in which one edit leads to few others. Every reduced word meets those
that are one edit away from it, and the pairs found there are compared letter
by letter. That finds every pair of words that differ by one letter. A rare
word is taken for a variant of its most frequent neighbour.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import arrays
from ledgerline.llm.storage import stored

#: The letters of Latin-1, where every letter is one byte, and what lies between them.
LETTERS = rb"[A-Za-z\xC0-\xFF]+"
PIECE_BYTES = 1 << 20
KEPT_WORDS = 500_000  # distinct words that a task counts before it hands them on
WORD_LETTERS = 1 << 16  # letters of words whose edits a task finds at once

#: The symbols of the reduced alphabet, and the one for each lower-case or accented letter.
SYMBOLS = "01234567"
_LATIN = [*range(0x61, 0x7B), *range(0xC0, 0x100)]
_REDUCED = "".join(map(chr, _LATIN)), "".join(SYMBOLS[zlib.crc32(bytes([code])) % len(SYMBOLS)] for code in _LATIN)


def _word_counter(min_letters: int):
    """A function for mapInArrow: (word, n) for the words of all texts, possibly in several rows."""

    def count(batches):
        find, gap, counts = re.compile(LETTERS).findall, re.compile(rb"[^A-Za-z\xC0-\xFF]"), Counter()

        def rows() -> pa.RecordBatch:
            kept = {word.decode("latin-1"): n for word, n in counts.items() if len(word) >= min_letters}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                # Characters beyond Latin-1 become question marks, which part words as they do.
                data, at = (text.as_py() or "").encode("latin-1", "replace").lower(), 0
                while len(data) - at > PIECE_BYTES and (end := gap.search(data, at + PIECE_BYTES)):
                    counts.update(find(data, at, end.start()))
                    at = end.end()
                counts.update(find(data, at))
                if len(counts) > KEPT_WORDS:
                    yield rows()
        yield rows()

    return count


def _one_edit_away(batches):
    """For mapInArrow: (item, key, own) for (item, reduced), a row for each distinct word that one edit leads to.

    Keys are hashes; ``own`` marks that of the word itself. A word's hash is the
    sum of its symbols' values, each times a power that stands for its place, so
    every edit changes the hash by a few terms.
    """
    base = np.uint64(0x9E3779B97F4A7C15)
    back = np.uint64(pow(int(base), -1, 1 << 64))
    symbols = arrays.mix(np.arange(1, len(SYMBOLS) + 1))
    for batch in batches:
        data, offsets = arrays.binary_column(batch, "reduced")
        items, sizes = batch.column("item").to_numpy(), np.diff(offsets)
        for size in np.unique(sizes):
            powers = np.full(size + 1, base)
            powers[0] = 1
            powers = np.cumprod(powers)
            rows = np.flatnonzero(sizes == size)
            for part in np.array_split(rows, min(len(rows), -(-len(rows) * int(size) // WORD_LETTERS))):
                values = symbols[data[offsets[part][:, None] + np.arange(size)] - ord(SYMBOLS[0])] * powers[:size]
                before = np.zeros((len(part), size + 1), np.uint64)
                np.cumsum(values, axis=1, out=before[:, 1:])
                own = before[:, -1:]
                deleted = before[:, :-1] + (own - before[:, 1:]) * back
                replaced = (own - values)[:, :, None] + symbols * powers[:size, None]
                inserted = (before + (own - before) * base)[:, :, None] + symbols * powers[:, None]
                keys = np.sort(np.concatenate([own, deleted, replaced.reshape(len(part), -1), inserted.reshape(len(part), -1)], axis=1), axis=1)
                new = np.ones(keys.shape, bool)
                new[:, 1:] = keys[:, 1:] != keys[:, :-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(items[part], new.sum(axis=1))), pa.array(keys[new].view(np.int64)), pa.array((keys == own)[new])], ["item", "key", "own"])


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5, text_col: str = "text") -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each frequent word of the texts.

    Words are runs of Latin letters (ASCII and U+00C0 to U+00FF), A-Z in lower
    case, with at least ``min_letters`` letters and ``min_count`` occurrences
    (``n``). ``n_near`` counts the words that differ from it by one letter that is
    inserted, deleted or replaced. The most frequent of them, in a tie the first
    in code-point order, is the word's ``form`` if it is ``ratio`` times as
    frequent. ``root`` follows forms to the last; a word without a form is its own
    root. ``ratio`` must be above 1. Null texts have no words.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(_word_counter(min_letters), "word string, n long")
    words = counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    words = stored(words.withColumn("item", F.xxhash64("word")), "words")

    around = words.select("item", F.translate("word", *_REDUCED).alias("reduced")).mapInArrow(_one_edit_away, "item long, key long, own boolean")
    others = around.where("own").select("key", F.col("item").alias("other_item"))
    pairs = around.join(others, "key").where("item <> other_item").select("item", "other_item")
    others = words.select(F.col("item").alias("other_item"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = (pairs.join(words.select("item", "word"), "item").join(others, "other_item").where(F.levenshtein("word", "other", 1) == 1)
            .select("word", "other", "other_n").distinct()
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")))
    known = (words.join(near, "word", "left")
             .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                     *[F.when(-F.col("best.less") >= ratio * F.col("n"), value).alias(name) for name, value in (("form", F.col("best.other")), ("form_n", -F.col("best.less")))]))
    known = stored(known.withColumn("root", F.coalesce("form", "word")), "forms")

    # Each turn doubles the way to the root; counts grow by the ratio with every step of it.
    most = known.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1, math.log(most, ratio)))) if most > 1 else 0):
        further = known.where("form is not null").select(F.col("word").alias("root"), F.col("root").alias("further"))
        known = known.join(further, "root", "left").withColumn("root", F.coalesce("further", "root")).drop("further")
        known = stored(known.select("word", "n", "n_near", "form", "form_n", "root"), "forms")
    return known
