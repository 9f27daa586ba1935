"""Group documents whose word n-gram sets have a high Jaccard similarity.

Each document becomes a set of n-gram hashes. Documents meet in tiles: a tile
is a band of set sizes and three minima of the set under random orders, so
only sets of like size and content share one. Inside a tile, 1024-bit maps of
the sets bound their overlap from above: every bit in which two maps differ
stands for at least one n-gram that only one set has. Pairs that pass are
compared exactly on their sorted arrays.

A pair at the threshold misses all tiles with a probability below 1e-8.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import arrays
from ledgerline.llm.linking import linked_groups
from ledgerline.llm.storage import stored

MINIMA = 3
BITS = 1024
MISS = 1e-8

_SIGNED = "item long, n_shingles long, tiles array<long>, bits array<long>"


def _sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted n-gram set of each text."""
    found = arrays.find_words(data, offsets)
    return [np.unique(arrays.whole_or_ngrams(found.hashes[a:b], words))
            for a, b in zip(found.firsts[:-1], found.firsts[1:])]


def _name(grams: np.ndarray) -> np.uint64:
    """A hash of the whole set."""
    return arrays.mix(np.add.reduce(arrays.mix(grams)) + np.uint64(len(grams)))[()]


def _signer(words: int, percent: int):
    """A function for mapInArrow that adds the columns of ``_SIGNED``."""
    bands = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** MINIMA))
    orders = arrays.mix(np.arange(1, bands * MINIMA + 1)) | np.uint64(1)

    def sign(batches):
        for batch, data, offsets in arrays.slices(batches, "text"):
            sets = _sets(data, offsets, words)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            names = np.zeros(len(sets), np.uint64)
            bits = np.zeros((len(sets), BITS), bool)
            tiles = [[]] * len(sets)
            if len(full):
                grams = np.concatenate([sets[i] for i in full])
                at = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                low = np.stack([np.minimum.reduceat(grams * order, at) for order in orders], axis=1)
                keys = low.reshape(len(full), bands, MINIMA)
                key = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(full), bands)).copy()
                for i in range(MINIMA):
                    key = arrays.mix(key + keys[:, :, i])
                for i, row in zip(full, key):
                    size = int(sizes[i])
                    names[i] = _name(sets[i])
                    bits[i, sets[i] >> np.uint64(65 - BITS.bit_length())] = True
                    band, top = size.bit_length(), (size * 100 // percent).bit_length()
                    tiles[i] = np.concatenate([arrays.mix(row + np.uint64(b)) for b in range(band, top + 1)]).view(np.int64)
            maps = np.packbits(bits, axis=1).view(np.int64)
            kept = [batch.column(c) for c in batch.schema.names if c != "text"]
            new = [pa.array(names.view(np.int64), mask=sizes == 0), pa.array(sizes, pa.int64()),
                   pa.array(tiles, pa.list_(pa.int64())), pa.array(list(maps), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                kept + new, [c for c in batch.schema.names if c != "text"] + ["item", "n_shingles", "tiles", "bits"])

    return sign


def _set_reader(words: int):
    """A function for mapInArrow: (item, grams) for each text, grams as sorted 64-bit integers."""

    def read(batches):
        for _, data, offsets in arrays.slices(batches, "text"):
            sets = [s for s in _sets(data, offsets, words) if len(s)]
            names = np.array([_name(s) for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(names), arrays.as_binary(sets)], ["item", "grams"])

    return read


def _overlap_checker(percent: int):
    """A function for mapInArrow that keeps (a, b) if their sets are similar enough."""

    def check(batches):
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                left = np.frombuffer(left.as_buffer(), np.uint64)
                right = np.frombuffer(right.as_buffer(), np.uint64)
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return check


def _bound(percent: int):
    """Whether the bit maps of two sets leave room for the similarity."""

    def may_link(left: str, right: str) -> Column:
        apart = " + ".join(f"bit_count({left}.bits[{i}] ^ {right}.bits[{i}])" for i in range(BITS // 64))
        both = f"({left}.n_shingles + {right}.n_shingles)"
        # shared <= (both - apart) / 2 and 100 * shared >= percent * (both - shared)
        return F.expr(f"{100 + percent} * ({both} - ({apart})) >= {2 * percent} * {both} "
                      f"AND 100 * least({left}.n_shingles, {right}.n_shingles) >= {percent} * greatest({left}.n_shingles, {right}.n_shingles)")

    return may_link


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for each row of ``docs``.

    Words are runs without ASCII white space, A-Z in lower case. Two documents
    link when their sets of ``words``-word n-grams share ``percent`` in a hundred
    of their union; component_id is the lowest id that links reach. A text with
    fewer words counts as one n-gram. A null or blank text has an empty set and
    links with nothing. Rows with a null id link as others do but give no
    component its id. Repeated rows come back as often as they came in.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
                        F.xxhash64(text_col).alias("text_key"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    signed = stored(texts.mapInArrow(_signer(words, percent), f"doc_id {id_type}, text_key long, {_SIGNED}"), "sets")

    items = stored(signed.where("item is not null").groupBy("item").agg(
        F.min("doc_id").alias("low_id"), F.min(F.struct("doc_id", "text_key")).alias("sample"),
        F.min(F.struct("n_shingles", "tiles", "bits")).alias("set")), "items")
    tiles = items.select("item", F.explode("set.tiles").alias("tile"))
    traits = items.select("item", "set.n_shingles", "set.bits")

    def verify(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct()
        samples = items.join(wanted, "item").select("sample.*").withColumnsRenamed({"doc_id": "id", "text_key": "key"})
        chosen = texts.join(samples, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left_semi")
        sets = stored(chosen.select("text").mapInArrow(_set_reader(words), "item long, grams binary"), "grams")
        return (pairs.join(sets.select(F.col("item").alias("a"), F.col("grams").alias("left")), "a")
                .join(sets.select(F.col("item").alias("b"), F.col("grams").alias("right")), "b")
                .mapInArrow(_overlap_checker(percent), "a long, b long").distinct())

    groups = linked_groups(tiles, traits, _bound(percent), verify, "n_shingles", percent)
    placed = items.select("item", "low_id").join(groups, "item", "left").withColumn("leader", F.coalesce("leader", "item"))
    lowest = placed.groupBy("leader").agg(F.min("low_id").alias("component_id"))
    named = stored(placed.join(lowest, "leader").select("item", "component_id"), "components")
    return (signed.select("doc_id", "n_shingles", "item").join(named, "item", "left")
            .select(F.col("doc_id").alias(id_col), "n_shingles",
                    F.when(F.col("item").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))
