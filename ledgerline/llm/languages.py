"""Identify the language of texts, and the spans of mixed ones.

Each word gets a score for each language from the letter trigrams that the
language's texts have. The script of a word narrows the languages that can
claim it. Viterbi's algorithm then labels the words of a text, with a penalty
for each switch, so that single odd words don't break up a span.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 16  # trigrams share this many counts
SWITCH = 8.0  # penalty, in natural log units
EVIDENCE = 12.0  # most that one word's letters can tell against a language; less than two switches
FOREIGN = 30.0  # penalty of a word in a script that the language doesn't use
SLICE_CHARS = 2 << 20

#: First code points of the ranges of scripts; a range ends where the next one starts.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Burmese"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2C00, "other"), (0x3040, "Kana"), (0x3400, "Han"), (0xA000, "other"),
    (0xAC00, "Hangul"), (0xD800, "other"), (0xF900, "Han"), (0xFB00, "other"), (0x20000, "Han"),
]


def _letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is none."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if chr(code).isalpha():
            table[code] = ord(chr(code).lower()[0])
    return table


def _words(texts: list[str], letters: np.ndarray):
    """Trigram slots of all letters, word starts (also in letters), scripts, and words of each text."""
    sizes = np.array([len(text) + 1 for text in texts])
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    folded = letters[codes]
    is_letter = folded > 0
    before = np.concatenate([[0, 0], folded[:-1]]).astype(np.uint32)
    older = np.where(before[1:] > 0, before[:-1], 0)
    slots = (folded * np.uint32(0x9E3779B1) ^ before[1:] * np.uint32(0x85EBCA77) ^ older * np.uint32(0xC2B2AE3D))
    slots = ((slots ^ slots >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(16))[is_letter]
    edges = np.diff(np.concatenate([[False], is_letter]).astype(np.int8), append=0)
    starts = np.flatnonzero(edges[:len(codes)] == 1)
    ends = np.flatnonzero(np.diff(np.concatenate([is_letter, [False]]).astype(np.int8)) == -1) + 1
    in_letters = np.concatenate([[0], np.cumsum(ends - starts)])
    limits = [first for first, _ in SCRIPTS]
    scripts = np.searchsorted(limits, codes[starts], side="right") - 1
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return slots, in_letters, scripts, starts, ends, offsets, np.searchsorted(starts, offsets)


def _portions(batches):
    """Cut batches so that the texts of each have about SLICE_CHARS characters."""
    for batch in batches:
        texts, row, size = [text or "" for text in batch.column("text").to_pylist()], 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= SLICE_CHARS or i + 1 == len(texts):
                yield batch.slice(row, i + 1 - row), texts[row:i + 1]
                row, size = i + 1, 0


def _counter(shared):
    """A function for mapInArrow: how often a language has each slot and, above SLOTS, each script."""

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch, texts in _portions(batches):
            langs = batch.column("lang").to_pylist()
            for lang in set(langs):
                own = [text for text, other in zip(texts, langs) if other == lang]
                slots, _, scripts, *_ = _words(own, shared.value)
                total = sums.setdefault(lang, np.zeros(SLOTS + len(SCRIPTS), np.int64))
                total += np.bincount(np.concatenate([slots, scripts + SLOTS]), minlength=len(total))
        for lang, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(total[at])],
                                             ["lang", "slot", "n"])

    return count


def fit_languages(docs: DataFrame, sample: int = 2000, lang_col: str = "lang", text_col: str = "text") -> dict:
    """A model from about ``sample`` documents of each language, or all if there are fewer.

    Rows without text or language are ignored. Whole rows are drawn, so copies of a
    text are drawn one by one, and each language has a row at least. The model's
    size depends on the number of languages alone.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                       F.pmod(F.xxhash64(*docs.columns), F.lit(1_000_000)).alias("draw")).where("lang is not null and text is not null")
    sizes = {lang: (n, low) for lang, n, low in rows.groupBy("lang").agg(F.count("*"), F.min("draw")).collect()}
    letters = _letter_table()
    if not sizes:
        return {"letters": letters, "langs": [], "scores": np.zeros((SLOTS, 0), np.float32), "scripts": np.zeros((len(SCRIPTS), 0), np.float32)}
    most = F.create_map(*[F.lit(x) for lang, (n, low) in sizes.items() for x in (lang, max(low, int(min(1.0, sample / n) * 1_000_000)))])
    chosen = rows.where(F.col("draw") <= most[F.col("lang")]).select("lang", "text")
    counts = (chosen.mapInArrow(_counter(spark.sparkContext.broadcast(letters)), "lang string, slot int, n long")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(sizes)
    table = np.zeros((SLOTS + len(SCRIPTS), len(langs)))
    table[counts["slot"], [langs.index(lang) for lang in counts["lang"]]] = counts["n"]
    grams, scripts = table[:SLOTS], table[SLOTS:]
    scores = np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * SLOTS)).astype(np.float32)
    # A language uses the scripts of at least a hundredth of its words; ranges of one name are one script.
    names = np.array([name for _, name in SCRIPTS])
    used = np.stack([scripts[names == name].sum(axis=0) for name in names])
    used = used >= np.maximum(scripts.sum(axis=0) / 100, 1)
    foreign = np.where(used | ~used.any(axis=1)[:, None], 0, -FOREIGN).astype(np.float32)
    return {"letters": letters, "langs": langs, "scores": scores, "scripts": foreign}


def _viterbi(scores: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The best label of each word; all texts advance together, word by word."""
    sizes = np.diff(firsts)
    order = np.argsort(-sizes, kind="stable")
    start, sizes = firsts[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), side="right")  # texts with a word at each step
    best = np.zeros((len(order), scores.shape[1]), np.float32)
    stays = np.ones(scores.shape, bool)
    origin = np.zeros(len(scores), np.int16)
    for step, n in enumerate(active):
        at, now = start[:n] + step, best[:n]
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - SWITCH
        stays[at], origin[at] = now >= switched, top
        now = np.maximum(now, switched) + scores[at]
        best[:n] = now - now.max(axis=1, keepdims=True)
    label = best.argmax(axis=1)
    labels = np.zeros(len(scores), np.int16)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at, now = start[:n] + step, label[:n]
        labels[at] = now
        label[:n] = np.where(stays[at, now], now, origin[at])
    return labels


def _labeller(shared):
    """A function for mapInArrow: language, score and spans of each text."""

    def label(batches):
        model = shared.value
        langs = model["langs"]
        for batch, texts in _portions(batches):
            slots, in_letters, scripts, starts, ends, offsets, firsts = _words(texts, model["letters"])
            preds, scores, spans = ["und"] * len(texts), [0.0] * len(texts), [[] for _ in texts]
            if len(starts) and langs:
                scored = np.add.reduceat(model["scores"][slots], in_letters[:-1], axis=0)
                scored = np.maximum(scored, scored.max(axis=1, keepdims=True) - EVIDENCE) + model["scripts"][scripts]
                labels = _viterbi(scored, firsts)
                sizes = np.diff(in_letters)
                for i, (a, b) in enumerate(zip(firsts[:-1], firsts[1:])):
                    if a == b:
                        continue
                    share = np.bincount(labels[a:b], weights=sizes[a:b], minlength=len(langs))
                    preds[i], scores[i] = langs[share.argmax()], float(share.max() / share.sum())
                    cuts = np.concatenate([[a], np.flatnonzero(np.diff(labels[a:b])) + a + 1, [b]])
                    spans[i] = [{"start": int(starts[x] - offsets[i]), "end": int(ends[y - 1] - offsets[i]), "lang": langs[labels[x]]}
                                for x, y in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(preds), pa.array(scores, pa.float64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))],
                ["row", "lang_pred", "score", "spans"])

    return label


def identify_languages(docs: DataFrame, model: dict, keep: list[str] | None = None, text_col: str = "text") -> DataFrame:
    """(row, lang_pred, score, spans) for each row of ``docs``.

    ``row`` holds the columns ``keep``, or all. ``score`` is the share of the
    letters in the language's spans. A null text, one without letters, and any
    text under a model without languages are "und" with the score 0.
    """
    row = F.struct(*[docs[c] for c in keep or docs.columns]).alias("row")
    rows = docs.select(row, F.col(text_col).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return rows.mapInArrow(_labeller(shared), f"row {kind}, lang_pred string, score double, "
                           "spans array<struct<start:int,end:int,lang:string>>")
