"""Pairs to compare come once and whole."""

from pyspark.sql import functions as F

from ledgerline.llm import linking


def test_each_pair_comes_once(spark):
    """Made-up items that all share thirty tiles; those of like size and another group are pairs."""
    sizes = [1, 4, 5, 8, 10, 16, 20, 25, 64, 80, 100]
    traits = spark.createDataFrame(list(enumerate(sizes)), "item long, size int")
    tiles = spark.range(30).select(F.col("id").alias("tile"), F.lit(5000).alias("n")).join(traits.select("item", (F.col("item") % 6).alias("leader")))
    pairs = linking.pairs_of_groups(tiles, traits, lambda a, b: F.expr(f"least({a}.size, {b}.size) * 100 >= 80 * greatest({a}.size, {b}.size)"), "size", 80)
    expected = [(a, b) for b in range(len(sizes)) for a in range(b) if sizes[a] * 100 >= 80 * sizes[b] and a % 6 != b % 6]
    assert sorted(map(tuple, pairs.collect())) == sorted(expected)
