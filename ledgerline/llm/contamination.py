"""Find passages of benchmark items in documents, and remove them.

The windows of the benchmark's words become a small hash set that every task
holds. Each document's word windows are looked up in it, and the words behind
every hit are compared before it counts. A benchmark above ``SLICE_LIMIT``
bytes is split, and documents pass one part after the other, so the size that
is broadcast at once stays bounded.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import arrays

SLICE_LIMIT = 32 << 20


def _window_set(items: pa.Table, size: int, least: int) -> tuple[list, list, dict]:
    """Item ids, their words, and their windows by length: sorted hashes, item, place."""
    all_words: list[list[bytes]] = []
    hashes: dict[int, list[tuple[np.ndarray, int]]] = {}
    for text in items.column("text").to_pylist():
        text = text or b""
        found = arrays.find_words(np.frombuffer(text, np.uint8), np.array([0, len(text)]), arrays.ALPHANUMERIC)
        if (n := min(size, len(found.hashes))) >= least:
            hashes.setdefault(n, []).append((arrays.ngrams(found.hashes, n), len(all_words)))
        all_words.append([text[a:b].lower() for a, b in zip(found.starts, found.ends)])
    by_length = {}
    for n, parts in hashes.items():
        keys = np.concatenate([grams for grams, _ in parts])
        owner = np.concatenate([np.full(len(grams), item) for grams, item in parts])
        place = np.concatenate([np.arange(len(grams)) for grams, _ in parts])
        order = np.argsort(keys, kind="stable")
        likely = np.zeros(1 << 16, bool)  # by the first 16 bits
        likely[keys >> np.uint64(48)] = True
        by_length[n] = keys[order], owner[order], place[order], likely
    return items.column("item_id").to_pylist(), all_words, by_length


def _occurrences(window_set: tuple, data: np.ndarray, words: arrays.Words):
    """Yield (first word, number of words, item) for every window that occurs."""
    _, item_words, by_length = window_set
    text_of = np.searchsorted(words.firsts, np.arange(len(words.hashes)), side="right")
    for n, (keys, owner, place, likely) in by_length.items():
        grams = arrays.ngrams(words.hashes, n)
        maybe = np.flatnonzero(likely[grams >> np.uint64(48)])
        maybe = maybe[text_of[maybe] == text_of[maybe + n - 1]]
        low, high = (np.searchsorted(keys, grams[maybe], side=side) for side in ("left", "right"))
        for at, a, b in zip(maybe[low < high], low[low < high], high[low < high]):
            window = [data[s:e].tobytes().lower() for s, e in zip(words.starts[at:at + n], words.ends[at:at + n])]
            for k in range(a, b):
                if item_words[owner[k]][place[k]:place[k] + n] == window:
                    yield at, n, int(owner[k])


def _scanner(shared):
    """A function for mapInArrow that adds a part of the benchmark to ``hits`` and ``items``."""

    def scan(batches):
        window_set = shared.value
        for batch, data, offsets in arrays.slices(batches, "text"):
            words = arrays.find_words(data, offsets, arrays.ALPHANUMERIC)
            earlier, _ = arrays.binary_column(batch, "hits")
            hit = earlier.astype(bool) if len(earlier) else np.zeros(len(words.hashes), bool)
            items = [set(found) for found in batch.column("items").to_pylist()]
            for at, n, item in _occurrences(window_set, data, words):
                hit[at:at + n] = True
                if window_set[0][item] is not None:
                    items[np.searchsorted(words.firsts, at, side="right") - 1].add(window_set[0][item])
            bounds = zip(words.firsts[:-1], words.firsts[1:])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), arrays.as_binary([hit[a:b] for a, b in bounds]),
                 pa.array([sorted(found) for found in items], pa.list_(pa.string()))], ["row", "text", "hits", "items"])

    return scan


def _cut(batches):
    """For mapInArrow: each row with its text without the runs of hit words."""
    for batch, data, offsets in arrays.slices(batches, "text"):
        words = arrays.find_words(data, offsets, arrays.ALPHANUMERIC)
        hits, _ = arrays.binary_column(batch, "hits")
        texts = []
        for i, (a, b) in enumerate(zip(words.firsts[:-1], words.firsts[1:])):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hits[a:b], [0]]).astype(np.int8)))
            kept, at = [], offsets[i]
            for first, last in zip(edges[::2], edges[1::2]):
                kept.append(data[at:words.starts[a + first]].tobytes())
                at = words.ends[a + last - 1]
            texts.append(b"".join([*kept, data[at:offsets[i + 1]].tobytes()]))
        texts = pa.array(texts, pa.binary(), mask=np.array(batch.column("text").is_null()))
        yield pa.RecordBatch.from_arrays([batch.column("row"), texts], ["row", "text"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, least: int = 1, text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(row, text, hits, items) for each row of ``docs``, which is kept whole in ``row``.

    Words are runs of ASCII letters, digits and characters beyond ASCII, A-Z in
    lower case. An item counts by its windows of ``window`` words, a shorter one
    as one window, and one of fewer than ``least`` not at all. ``hits`` has a byte for each word of the text, 1 if it lies in
    an occurring window; ``items`` names the items with such windows. Null and
    empty texts have no words. An item without an id marks words but has no name.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), F.col(item_text_col).cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / SLICE_LIMIT))
    found = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col(text_col).cast("binary").alias("text"),
                        F.lit(b"").alias("hits"), F.array().cast("array<string>").alias("items"))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        found = found.mapInArrow(_scanner(spark.sparkContext.broadcast(_window_set(own.toArrow(), window, least))), found.schema)
    return found


def hit_count(hits: Column) -> Column:
    """How many words of ``hits`` are marked."""
    return F.length(F.replace(hits.cast("string"), F.lit("\0"), F.lit("")))


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, least: int = 8, remove: str = "documents",
                  text_col: str = "text", **columns: str) -> DataFrame:
    """``docs`` without benchmark passages, in its own columns.

    ``remove`` is "documents", which drops every document with a hit, or "spans",
    which cuts the hit words and what stands between them out of the text. Items
    of fewer than ``least`` words are too common to tell anything.
    """
    found = benchmark_hits(docs, benchmark, window, least, text_col, **columns)
    if remove == "documents":
        return found.where(hit_count(F.col("hits")) == 0).select("row.*")
    if remove != "spans":
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    cut = found.mapInArrow(_cut, found.select("row", "text").schema)
    return cut.select(*[F.col("text").cast("string").alias(c) if c == text_col else F.col("row").getField(c) .alias(c) for c in docs.columns])
