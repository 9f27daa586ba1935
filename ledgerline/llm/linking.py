"""Link similar items and find the groups that the links connect.

Candidates come as ``tiles``: items that may be similar share a tile. Large
groups of similar items must not turn into all their pairs, so the work has
two steps. First all items of a large tile are compared with a few of them,
the pivots. Then only items that are still in different groups are compared with
each other, within tiles, with a cheap bound inside the join. Groups come out
as if all pairs of each tile had been compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import drop, stored

#: Items of a tile that one task compares with the whole tile.
SHARE = 2000

#: Tiles with more items than this are large.
LARGE = 16

#: Items of each large tile that all its items are compared with at a turn.
PIVOTS = 4

#: Turns end when the pairs that are left are at most this many for each item, or
#: when a turn leaves most of them.
PAIRS_LEFT = 2


def connected_groups(edges: DataFrame) -> DataFrame:
    """(item, leader) for the items of ``edges`` (a, b); the leader is the lowest one.

    Leaders themselves and items without an edge have no row. Every step hangs
    each item's neighbours on the lowest of them, so paths shrink quickly and
    no task holds a group. An empty table gives an empty one.
    """
    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("item", "leader"))).first()

    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("item"),
                                                F.least("a", "b").alias("leader")).distinct(), "edges")
    before = state(edges)
    while before[0]:
        # Neighbours above an item move to its lowest neighbour.
        both = edges.unionAll(edges.select(F.col("leader").alias("item"), F.col("item").alias("leader")))
        low = both.groupBy("item").agg(F.least(F.min("leader"), F.col("item")).alias("low"))
        large = (both.join(low, "item").where("leader > item")
                 .select(F.col("leader").alias("item"), F.col("low").alias("leader")).distinct())
        # An item's neighbours below it, and the item, move to the lowest of them.
        low = large.groupBy("item").agg(F.min("leader").alias("low"))
        small = (large.join(low, "item")
                 .select(F.explode(F.array(F.struct("item", F.col("low").alias("leader")),
                                           F.struct(F.col("leader").alias("item"), F.col("low").alias("leader")))).alias("e"))
                 .select("e.*").where("item <> leader").distinct())
        edges = stored(small, "edges", instead_of=edges)
        after = state(edges)
        if after == before:
            break
        before = after
    return edges


def pairs_of_groups(tiles: DataFrame, traits: DataFrame, may_link: Callable[[str, str], Column], size: str, percent: int) -> DataFrame:
    """(a, b) for the items that share a tile, have another leader and may link; each pair once.

    ``tiles`` has (tile, n, item, leader). Similar items share many tiles; a pair
    comes from the lowest one. Only items of like size meet.
    """
    tiles = stored(tiles, "tiles")
    own = tiles.groupBy("item").agg(F.collect_set("tile").alias("tiles"))
    # Sizes that may link are at most one band apart; the bands are a little wider, against rounding.
    band = F.floor(F.log(size) / (math.log(100 / percent) + 1e-6)).cast("int")
    rows = stored(tiles.join(own, "item").join(traits, "item")
                  .select("tile", F.ceil(F.col("n") / SHARE).cast("int").alias("shares"), band.alias("band"),
                          F.struct("leader", F.expr("filter(tiles, x -> x < tile)").alias("lower"), *traits.columns).alias("row")), "tiles", instead_of=tiles)
    left = rows.select("tile", F.expr("pmod(xxhash64(row.item), shares)").cast("int").alias("share"), "band", F.col("row").alias("l"))
    right = (rows.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
             .select("tile", "share", F.col("band").alias("own"), F.explode(F.sequence(F.col("band") - 1, F.col("band"))).alias("band"), F.col("row").alias("r")))
    # The left item is in the lower band, or is the lower one of a band.
    return (left.join(right, ["tile", "share", "band"])
            .where(((F.col("band") < F.col("own")) | (F.col("l.item") < F.col("r.item"))) & (F.col("l.leader") != F.col("r.leader"))
                   & may_link("l", "r") & ~F.arrays_overlap("l.lower", "r.lower"))
            .select(F.least("l.item", "r.item").alias("a"), F.greatest("l.item", "r.item").alias("b")))


def linked_groups(tiles: DataFrame, traits: DataFrame, may_link: Callable[[str, str], Column],
                  verify: Callable[[DataFrame], DataFrame], size: str, percent: int) -> DataFrame:
    """(item, leader) of the items that links connect, without the leaders themselves.

    ``tiles`` has (tile, item) with 64-bit hashes as items; ``traits`` has one row
    for each item with the columns that ``may_link`` reads from structs of two
    names: it must hold for every real link. ``verify`` keeps the true links of
    (a, b). The trait ``size`` of a linked item is at least ``percent`` in a
    hundred of the other's.
    """
    shared = tiles.groupBy("tile").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(tiles.join(shared, "tile"), "tiles")

    def bounded(pairs: DataFrame) -> DataFrame:
        left = traits.select(F.col("item").alias("a"), F.struct(*traits.columns).alias("l"))
        right = traits.select(F.col("item").alias("b"), F.struct(*traits.columns).alias("r"))
        return pairs.join(left, "a").join(right, "b").where(may_link("l", "r")).select("a", "b")

    def still_open(members: DataFrame, groups: DataFrame) -> DataFrame:
        """The tiles whose items are in more than one group."""
        placed = members.join(groups, "item", "left").withColumn("leader", F.coalesce("leader", "item"))
        split = placed.groupBy("tile").agg(F.min("leader").alias("low"), F.max("leader").alias("high")).where("low <> high").select("tile")
        return placed.join(split, "tile")

    links = groups = None
    large = members.where(F.col("n") > LARGE).withColumn("leader", F.col("item"))
    turn, pairs_left, items = 0, None, traits.count()
    while True:
        # XOR with a number reorders hashes, so each number gives a tile another lowest item.
        orders = [((turn * PIVOTS + i) * 0x9E3779B97F4A7C15 + (i << 61)) % (1 << 64) - (1 << 63) for i in range(PIVOTS)]
        pivots = large.groupBy("tile").agg(*[F.min(F.col("item").bitwiseXOR(F.lit(n))).alias(f"p{i}") for i, n in enumerate(orders)])
        pivots = pivots.select("tile", F.explode(F.array_distinct(F.array(*[F.col(f"p{i}").bitwiseXOR(F.lit(n)) for i, n in enumerate(orders)]))).alias("item"))
        pivots = (pivots.join(large, ["tile", "item"]).groupBy("tile")
                  .agg(F.collect_list(F.struct(F.col("item").alias("pivot"), F.col("leader").alias("group"))).alias("pivots")))
        pairs = (large.join(pivots, "tile").select("item", "leader", F.inline("pivots")).where("leader <> `group`")
                 .select(F.least("item", "pivot").alias("a"), F.greatest("item", "pivot").alias("b")).distinct())
        found = verify(stored(bounded(pairs), "pairs"))
        links = stored(found if links is None else links.unionAll(found), "links")
        groups = connected_groups(links)
        large = stored(still_open(large.drop("leader"), groups), "tiles", instead_of=large if turn else None)
        # Pairs of different groups within tiles: all pairs without those inside the groups.
        sizes = large.groupBy("tile", "leader").count().groupBy("tile").agg(F.sum("count").cast("double").alias("all"), F.sum(F.pow("count", F.lit(2))).alias("own"))
        before, pairs_left = pairs_left, sizes.agg(F.sum((F.col("all") * F.col("all") - F.col("own")) / 2)).first()[0] or 0
        turn += 1
        if pairs_left <= PAIRS_LEFT * items or before is not None and pairs_left > before / 2:
            break
    drop(large)

    # All pairs of what shares a tile but no group yet.
    rest = pairs_of_groups(still_open(members, groups), traits, may_link, size, percent)
    rest = stored(rest, "pairs")
    if rest.isEmpty():
        return groups
    return connected_groups(links.unionAll(verify(rest)))
