"""Fingerprint texts by their improbable byte sequences, and compare fingerprints.

Every window of ``WINDOW`` bytes has an entropy. Windows of a usual entropy say
little about a text, unusual ones much, so windows rank by how rare their
entropy is. A window that has the rarest rank among enough of its neighbours
becomes a feature. Features go into Bloom filters, a new one after each
``PER_FILTER`` features, and the fingerprint is the chain of filters. Two
fingerprints compare filter by filter, by the share of common bits beyond
what chance gives.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

from ledgerline.llm import arrays

WINDOW = 16
NEIGHBOURS = 16
LEADS = 4  # neighbourhoods in which a feature must be the rarest
PER_FILTER = 160
FILTER_BITS = 2048
HASHES = 5
USUAL_ENTROPY = 3.1  # bits a byte, about the mode for windows of written text
CUTOFF = 0.2  # likeness below which common bits count as chance

# n * log2(n) in 1/4096 bits, so that running sums are exact.
_TERMS = np.array([0, *(round(n * np.log2(n) * 4096) for n in range(1, WINDOW + 1))], dtype=np.int32)


def _ranks(data: np.ndarray) -> np.ndarray:
    """The rarity rank of each window: 0 for the least usual entropy."""
    count = len(data) - WINDOW + 1
    ahead = np.zeros(len(data), np.uint8)  # equal bytes among the next ones
    behind = np.zeros(len(data), np.uint8)
    for step in range(1, WINDOW):
        same = data[step:] == data[:-step]
        ahead[:-step] += same
        behind[step:] += same
    first = _TERMS[np.bincount(data[:WINDOW], minlength=256)].sum()
    gains = _TERMS[behind[WINDOW:] + 1] - _TERMS[behind[WINDOW:]]
    losses = _TERMS[ahead[:count - 1] + 1] - _TERMS[ahead[:count - 1]]
    sums = first + np.concatenate([[0], np.cumsum(gains - losses)])
    entropy = np.log2(WINDOW) - sums / (4096 * WINDOW)
    rarity = np.abs(entropy - USUAL_ENTROPY)
    return np.rint((4 - rarity) * 250).astype(np.int64)


def _features(data: np.ndarray) -> np.ndarray:
    """Hashes of the selected windows, in text order."""
    if len(data) < WINDOW:
        data = np.concatenate([data, np.zeros(WINDOW - len(data), np.uint8)])
    ranks = _ranks(data)
    # The lowest rank of each neighbourhood; the first one wins a tie.
    lowest = ranks * len(ranks) + np.arange(len(ranks))
    width = min(NEIGHBOURS, len(ranks))
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    leads = np.bincount(lowest % len(ranks))
    chosen = np.flatnonzero(leads >= min(LEADS, leads.max()))
    bytes_of = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[chosen]
    halves = np.ascontiguousarray(bytes_of).view(np.uint64)
    return arrays.mix(arrays.mix(halves[:, 0]) + halves[:, 1])


def fingerprint(text: str) -> str:
    """The chained Bloom filters of a text, in base64; an empty text has none."""
    if not text:
        return ""
    hashes = _features(np.frombuffer(text.encode(), np.uint8))
    bits = np.zeros((-(-len(hashes) // PER_FILTER), FILTER_BITS), bool)
    row = np.arange(len(hashes)) // PER_FILTER
    for i in range(HASHES):
        bits[row, (hashes >> np.uint64(11 * i)) & np.uint64(FILTER_BITS - 1)] = True
    return base64.b64encode(np.packbits(bits, axis=1).tobytes()).decode()


def likeness(left: str, right: str) -> float:
    """0 for unrelated and 1 for equal fingerprints.

    Each filter of the shorter fingerprint counts with its best match in the
    other, in proportion to the bits that it has set. Two empty texts are alike; an empty one is unlike any other.
    """
    if left == right:
        return 1.0
    if not left or not right:
        return 0.0
    a, b = (np.unpackbits(np.frombuffer(base64.b64decode(x), np.uint8)).reshape(-1, FILTER_BITS).astype(np.float32)
            for x in sorted((left, right), key=lambda x: (len(x), x)))
    sizes_a, sizes_b = a.sum(axis=1)[:, None], b.sum(axis=1)[None, :]
    common, chance = a @ b.T, sizes_a * sizes_b / FILTER_BITS
    share = (common - chance) / np.maximum(np.sqrt(sizes_a * sizes_b) - chance, 1)
    best = np.clip(share, 0, 1).max(axis=1)
    return float(min(1.0, np.average(np.where(best >= CUTOFF, best, 0), weights=sizes_a[:, 0])))


def _comparer(texts: list[str]):
    """A function for mapInArrow: (row, prints, likeness) for (row, texts)."""

    def compare(batches):
        known = functools.lru_cache(maxsize=8)(fingerprint)  # a text often comes back in the next row
        for batch in batches:
            prints = [[known(text.as_py() or "") for text in row] for row in zip(*(batch.column(name) for name in texts))]
            near = [[likeness(first, other) for other in rest] for first, *rest in prints]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(prints, pa.list_(pa.string())), pa.array(near, pa.list_(pa.float64()))],
                                             ["row", "prints", "near"])

    return compare


def compare_texts(rows: DataFrame, text_col: str = "text", other_cols: list[str] | None = None) -> DataFrame:
    """``rows`` with fingerprints in place of texts, and how like the first text the others are.

    ``text_col`` becomes ``fingerprint``; each of ``other_cols`` becomes
    ``{name}_fingerprint`` and ``near_{name}``, from 0 to 1. Equal texts have equal
    fingerprints. A null text counts as empty. Rows stay where they are.
    """
    other_cols = other_cols or []
    names = [f"t{i}" for i in range(len(other_cols) + 1)]
    kept = [c for c in rows.columns if c not in (text_col, *other_cols)]
    packed = rows.select(F.struct(F.lit(0).alias("_"), *[rows[c] for c in kept]).alias("row"),
                         *[rows[c].alias(name) for c, name in zip([text_col, *other_cols], names)])
    found = packed.mapInArrow(_comparer(names), packed.select("row").schema.add("prints", ArrayType(StringType())).add("near", ArrayType(DoubleType())))
    return found.select(*[F.col("row")[c].alias(c) for c in kept], F.col("prints")[0].alias("fingerprint"),
                        *[F.col("prints")[i].alias(f"{c}_fingerprint") for i, c in enumerate(other_cols, 1)],
                        *[F.col("near")[i].alias(f"near_{c}") for i, c in enumerate(other_cols)])
