"""Seeded splits, folds and class rebalancing.

Every random choice is an ordering by ``xxhash64(seed, key)``: it does not depend on
partitioning or on row order, reruns give the same result, and exact sizes such as
``ceil(0.2 n)`` come from distributed ranks (``ranking.ranked_by_hash``) rather than
from sampling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.operators.ranking import group_sizes, hash_order, ranked_by_hash

#: The hash range is counted in two to the power of this many slices.
SLICE_BITS = 12


def exact_fraction_split(df: DataFrame, key_cols: Sequence[str], fraction: float = 0.2, seed: int = 42,
                         group_cols: Sequence[str] = (), name: str = "split",
                         test: str = "test", train: str = "train") -> DataFrame:
    """Mark exactly ``ceil(fraction * n)`` rows of each group as test, chosen by seeded hash order."""
    groups = list(group_cols)
    ranked = ranked_by_hash(df, groups, key_cols, seed)
    sizes = group_sizes(df, groups)
    if groups:
        joined = ranked.join(F.broadcast(sizes), groups)
    else:
        joined = ranked.withColumn("_o", F.lit(1)).join(F.broadcast(sizes.withColumn("_o", F.lit(1))), "_o").drop("_o")
    cut = F.ceil(F.lit(fraction) * F.col("_size"))
    return joined.withColumn(name, F.when(F.col("_rank") < cut, test).otherwise(train)).drop("_rank", "_size")


def entity_split(df: DataFrame, entity: str, fraction: float = 0.2, seed: int = 42,
                 name: str = "split") -> DataFrame:
    """Split entities (not rows) so each entity's rows sit wholly on one side."""
    entities = df.select(entity).distinct()
    chosen = exact_fraction_split(entities, [entity], fraction, seed, name=name)
    return df.join(chosen, entity)


def hash_folds(df: DataFrame, key_cols: Sequence[str], k: int = 3, seed: int = 42,
               group_cols: Sequence[str] = (), name: str = "fold") -> DataFrame:
    """Fold = rank mod k in seeded hash order within each group: fold sizes differ by at most one."""
    ranked = ranked_by_hash(df, list(group_cols), key_cols, seed)
    return ranked.withColumn(name, F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank")


def group_kfold(df: DataFrame, entity: str, k: int = 3, seed: int = 42, name: str = "fold") -> DataFrame:
    """Each entity in exactly one fold; every fold non-empty when there are at least k entities."""
    folds = hash_folds(df.select(entity).distinct(), [entity], k, seed, name=name)
    return df.join(folds, entity)


def undersample(df: DataFrame, label: str, key_cols: Sequence[str], seed: int = 42) -> DataFrame:
    """Keep all rows of the smaller class and as many seeded-hash-chosen rows of the larger one.

    Rows are first counted by class and slice of the hash range.  The counts tell how many rows of each
    slice are wanted, so only slices that are kept get ordered and no class is ordered as a whole.
    """
    hashed = df.where(F.col(label).isNotNull()).withColumn("_h", hash_order(seed, *key_cols)).withColumn(
        "_slice", F.shiftright("_h", 64 - SLICE_BITS))
    counts = hashed.groupBy(label, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    fewest = counts.groupBy(label).agg(F.sum("_n").alias("_size")).agg(F.min("_size").alias("_m"))
    before = F.sum("_n").over(Window.partitionBy(label).orderBy("_slice")) - F.col("_n")
    wanted = counts.withColumn("_before", before).crossJoin(F.broadcast(fewest)).select(
        label, "_slice", (F.col("_m") - F.col("_before")).alias("_wanted")).where("_wanted > 0")
    order = Window.partitionBy(label, "_slice").orderBy("_h", *key_cols)
    kept = hashed.join(F.broadcast(wanted), [label, "_slice"]).withColumn("_rank", F.row_number().over(order))
    return kept.where(F.col("_rank") <= F.col("_wanted")).drop("_h", "_slice", "_wanted", "_rank")


def balanced_weights(df: DataFrame, label: str, name: str = "weight", classes: int = 2) -> DataFrame:
    """Row weight n / (classes * n_class), so each class of a binary label carries half the weight."""
    labelled = df.where(F.col(label).isNotNull())
    sizes = group_sizes(labelled, [label])
    totals = sizes.agg(F.sum("_size").alias("_n"))
    w = sizes.withColumn("_o", F.lit(1)).join(F.broadcast(totals.withColumn("_o", F.lit(1))), "_o").select(
        label, (F.col("_n") / (F.lit(classes) * F.col("_size"))).alias(name))
    return labelled.join(F.broadcast(w), label)
