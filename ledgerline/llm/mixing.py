"""Sample documents so that sources, languages and topics reach target shares.

The tokens of each combination of categories form one cell. Iterative
proportional fitting scales the cells until each category has its target share
of all tokens. A cell's scale is the rate at which its documents are sampled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

ROUNDS = 50  # fitting ends earlier, once it is exact to TOLERANCE
TOLERANCE = 1e-3
ROUNDS_A_JOB = 4


def word_count(text: Column) -> Column:
    """The number of runs without white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def text_form(text: Column) -> Column:
    """A coarse topic for texts without a topic label: table, note or prose."""
    return (F.when(F.contains(text, F.lit(" | ")), "table")
            .when(F.coalesce(F.length(text), F.lit(0)) < 200, "note").otherwise("prose"))


def flattened_shares(cells: DataFrame, dimension: str, power: float = 0.7) -> DataFrame:
    """(value, share) with each category's tokens to a power below 1, which lifts small ones."""
    sums = cells.groupBy(F.col(dimension).alias("value")).agg(F.sum("tokens").alias("tokens"))
    return sums.select("value", F.pow("tokens", F.lit(power)).alias("share"))


def fit_cells(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with ``weight``: tokens scaled until every dimension has its target shares.

    ``targets`` gives (value, share) for columns of ``cells``; shares count in
    proportion to each other. Null is a category like any other. A category
    without a target, or with a share of 0, gets the weight 0.
    """
    spark = cells.sparkSession
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    for name, shares in targets.items():
        cells = (cells.join(shares.select(F.col("value").alias("_value"), F.col("share").cast("double").alias(f"_{name}")),
                            F.col(name).eqNullSafe(F.col("_value")), "left").drop("_value").fillna(0.0, [f"_{name}"]))
    scaled = F.when(reduce(Column.__and__, [F.col(f"_{name}") > 0 for name in targets]), F.col("tokens")).otherwise(0)
    cells = stored(cells.withColumn("weight", scaled.cast("double")), "cells")
    # Each target as tokens, spread over the categories that occur.
    for name in targets:
        present = cells.where("weight > 0").select(name, f"_{name}").distinct().agg(F.sum(f"_{name}")).first()[0] or 1.0
        cells = cells.withColumn(f"_{name}", F.col(f"_{name}") * (total / present))
    for _ in range(0, ROUNDS, ROUNDS_A_JOB):
        for name in list(targets) * ROUNDS_A_JOB:
            mass = F.sum("weight").over(Window.partitionBy(name))
            cells = cells.withColumn("weight", F.when(mass > 0, F.col("weight") * F.col(f"_{name}") / mass).otherwise(0.0))
        cells = stored(cells, "cells")
        off = [cells.groupBy(name).agg((F.sum("weight") - F.max(f"_{name}")).alias("off")).agg(F.max(F.abs("off"))) for name in targets]
        if max(row[0] or 0.0 for row in reduce(DataFrame.unionAll, off).collect()) <= TOLERANCE * total:
            break
    return cells.drop(*[f"_{name}" for name in targets])


def sample_to_targets(docs: DataFrame, dimensions: dict[str, Column], power: float = 0.7, share: float = 1.0,
                      seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sampled rows of ``docs`` with ``sample_weight``.

    ``dimensions`` names the categories whose token shares are flattened to
    ``power``. ``share`` scales all rates. A document with a rate below 1 is kept
    with that probability and weighs 1; one above 1 is kept and weighs its rate,
    so weighted token counts meet the targets. The choice depends on id, text and
    seed alone: repeated rows are kept or dropped together. Documents without
    words carry no tokens; they follow the rate of their cell, or 0.
    """
    names = [f"d{i}" for i in range(len(dimensions))]
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *[column.alias(name) for name, column in zip(names, dimensions.values())])
    cells = stored(rows.groupBy(*names).agg(F.sum(word_count(F.col("row")[text_col])).alias("tokens")), "cells")
    fitted = fit_cells(cells, {name: flattened_shares(cells, name, power) for name in names})
    rates = fitted.select(*[F.col(name).alias(f"{name}_") for name in names],
                          F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens") * share).otherwise(0.0).alias("rate"))
    same = reduce(Column.__and__, [F.col(name).eqNullSafe(F.col(f"{name}_")) for name in names])
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("row")[id_col], F.col("row")[text_col]), F.lit(1 << 53)) / float(1 << 53)
    return (rows.join(rates, same).where(draw < F.col("rate"))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns], F.greatest("rate", F.lit(1.0)).alias("sample_weight")))
