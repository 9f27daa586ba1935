"""Find the items that have a key in common, for more keys than rows could carry.

Tasks pack the keys of many items into sorted arrays, one for each range of
hashes. The arrays of a range meet in one task, which hands on the keys that at
least two items have. Keys that many items share would fill that task; where a
pack has more than ``COMMON`` items with a key, it sends only two of them there
and hands on the others by itself. Near copies share most of their keys, so many
keys have the same items; a set of items comes out once. Within a range, 32 bits of a key are enough:
two that agree by chance cost a comparison and nothing else.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm import arrays

PACK_KEYS = 1 << 20
RANGE_KEYS = 2 << 20
COMMON = 16


def _packer(keys_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]], ranges: int):
    """A function for mapInArrow: (part, home, kind, keys, items) with the packed arrays.

    ``home`` is the range of the keys, ``part`` the task that gets them. The kind is
    0 for rare keys, 1 for the first items of common ones and 2 for their others.
    """

    def packed(parts: list[tuple[np.ndarray, np.ndarray]]):
        keys, items = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys, kind="stable")
        keys, items = keys[order], items[order]
        first = np.searchsorted(keys, keys)
        common = np.searchsorted(keys, keys, side="right") - first > COMMON
        kinds = common * (1 + (np.arange(len(keys)) - first > 1))
        for kind in range(3):
            own, who = keys[kinds == kind], items[kinds == kind]
            cuts = np.searchsorted(own >> np.uint64(32), (np.arange(ranges + 1) << 32) // ranges)
            full = np.flatnonzero(np.diff(cuts))
            spread = np.arange(len(full)) * 7919 + int(keys[len(keys) // 2] % np.uint64(1 << 30))  # these need not meet
            bounds = list(zip(cuts[full], cuts[full + 1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(spread % ranges if kind == 2 else full, pa.int32()), pa.array(full, pa.int32()), pa.array([kind] * len(full), pa.int32()),
                 pa.array([own[a:b].astype(np.uint32).tobytes() for a, b in bounds], pa.binary()), pa.array([who[a:b].tobytes() for a, b in bounds], pa.binary())],
                ["part", "home", "kind", "keys", "items"])

    def pack(batches):
        parts, size = [], 0
        for batch in batches:
            items, owner, keys = keys_of(batch)
            parts.append((keys, items[owner]))
            size += len(keys)
            if size >= PACK_KEYS:
                yield from packed(parts)
                parts, size = [], 0
        if size:
            yield from packed(parts)

    return pack


def _shared(table: pa.Table) -> pa.Table:
    """For applyInArrow: (tile, item) for the keys of a range that two items have.

    The tile of a rare key is a hash of its items, that of a common one the key.
    """
    keys = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("keys")]
    items = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("items")])
    kinds, home = (np.repeat(table.column(c).to_numpy(), [len(x) for x in keys]) for c in ("kind", "home"))
    keys = home.astype(np.uint64) << np.uint64(32) | np.concatenate(keys)
    others = kinds == 2
    order = np.flatnonzero(~others)[np.argsort(keys[~others], kind="stable")]
    own, who = keys[order], items[order]
    starts = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.zeros(0, int)
    sizes = np.diff(np.append(starts, len(own)))
    if len(own):
        sets = arrays.mix(np.add.reduceat(arrays.mix(who), starts) + sizes.astype(np.uint64))
        names = np.where(np.maximum.reduceat(kinds[order], starts) == 1, own[starts], sets)
        shared = np.repeat(sizes > 1, sizes)
        own, who = np.repeat(names, sizes)[shared], who[shared]
    return pa.table({"tile": np.append(own, keys[others]).view(np.int64), "item": np.append(who, items[others]).view(np.int64)})


def shared_keys(df: DataFrame, keys_of: Callable, total: int) -> DataFrame:
    """(tile, item) for the sets of at least two items of ``df`` that have a key in common.

    ``keys_of`` takes an Arrow batch of ``df`` and returns its items, and for each
    key the place of its item and the key, all as numpy arrays of 64-bit integers.
    An item must not have a key twice. ``total`` is about the number of keys.
    """
    ranges = max(1, -(-total // RANGE_KEYS))
    packed = df.mapInArrow(_packer(keys_of, ranges), "part int, home int, kind int, keys binary, items binary")
    return packed.groupBy("part").applyInArrow(_shared, "tile long, item long").distinct()
