"""Isotonic regression of a 0/1 label on a score by pooling adjacent violators.

Neighbouring scores whose positive shares fall are pooled into one block with a common share.
Blocks may be pooled in any order, so each range of scores is pooled by itself first, then the
blocks of ``FAN_IN`` neighbouring ranges together, until one range is left.  The last task sees
the blocks only: for n rows there are at most some n^(2/3) distinct shares in rising order.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.operators.ranking import with_range_bucket
from monthwise.runtime import cut_lineage

FAN_IN = 16
_BLOCK = "range int, low double, first int, last int, n long, n_positive long"


def _pool(blocks: pd.DataFrame) -> pd.DataFrame:
    """Pools blocks of rising scores until their positive shares rise too."""
    kept: list[tuple] = []
    for place, low, first, last, n, positive in blocks.sort_values("low").itertuples(index=False):
        # whole numbers of any size, so shares are compared exactly
        while kept and kept[-1][5] * n >= positive * kept[-1][4]:
            place, low, first, _, more, hits = kept.pop()
            n, positive = n + more, positive + hits
        kept.append((place, low, first, last, n, positive))
    return pd.DataFrame(kept, columns=blocks.columns)


def isotonic(scores: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """``(score, n, n_positive, calibrated)`` for every distinct score.

    ``calibrated`` never falls as the score rises and has the least squared error from the label.
    """
    counts = scores.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(score).alias("score")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("n_positive"))
    counts = cut_lineage(with_range_bucket(counts, [], "score", "range"))
    blocks = counts.select("range", F.col("score").alias("low"), F.col("range").alias("first"), F.col("range").alias("last"), "n", "n_positive")
    blocks = cut_lineage(blocks.groupBy("range").applyInPandas(_pool, _BLOCK))
    ranges = (blocks.agg(F.max("range")).first()[0] or 0) + 1
    while ranges > 1:
        blocks = blocks.withColumn("range", F.floor(F.col("range") / FAN_IN).cast("int")).groupBy("range").applyInPandas(_pool, _BLOCK)
        ranges = -(-ranges // FAN_IN)
    # a block is looked up in every range that it reaches into, where it comes before the scores it covers
    starts = blocks.select(F.explode(F.sequence("first", "last")).alias("range"), F.col("low").alias("score"),
                           (F.col("n_positive") / F.col("n")).alias("share"))
    both = counts.unionByName(starts, allowMissingColumns=True)
    upto = Window.partitionBy("range").orderBy("score", F.col("share").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("calibrated", F.last("share", ignorenulls=True).over(upto)).where(F.col("n").isNotNull()).select(
        "score", "n", "n_positive", "calibrated")
