"""Nearest-vector searches of a stated query set against all rows, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block.  A task holds one block of queries and one of candidates at a time.
BLOCK = 4096

#: (candidate ids, candidates, query ids, queries) -> (query index, candidate index, score) of each block's best
Searcher = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """True for a vector with components, all of them finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def vector_rows(table: DataFrame, id_col: str, vector: Column, counted: Callable[[Column], Column] = lambda v: v) -> DataFrame:
    """``(id, v)``: the usable vectors as ``counted``; rows that then repeat both id and vector count once."""
    rows = table.select(F.col(id_col).cast("long").alias("id"), vector.cast("array<double>").alias("v"))
    return rows.where(F.col("id").isNotNull() & usable(F.col("v"))).select("id", counted(F.col("v")).alias("v")).distinct()


def _blocks(rows: DataFrame, n: int, name: str) -> DataFrame:
    """Rows packed into ``n`` blocks for each vector length, each a row of ids, vector hashes and joined components."""
    packed = rows.groupBy(F.size("v").alias("dim"), F.pmod(F.xxhash64("id", "v"), F.lit(n)).alias(name)).agg(
        F.collect_list(F.struct("id", "v", F.xxhash64("v").alias("hash"))).alias("rows"))
    return packed.select("dim", name, F.col("rows.id").alias(f"{name}_ids"), F.col("rows.hash").alias(f"{name}_hashes"),
                         F.flatten("rows.v").alias(f"{name}_values"))


def search(queries: DataFrame, candidates: DataFrame, k: int, make: Callable[[], Searcher], score_type: str) -> DataFrame:
    """The ``k`` best of ``candidates(id, v)`` for each of ``queries(id, v)``, ties to the smaller id.

    Every block of queries meets every block of candidates of the same vector length in one
    row, so memory stays the same at any table size.  The ``k`` best of each block are merged
    with a window that drops all but ``k`` rows of a query before they are shuffled.  Differing
    vectors of one id are queries and candidates of their own, each query with its own ranks.
    Returns query_id, rank, vec_id, score.
    """
    n_query, n_candidate = (max(1, -(-t.count() // BLOCK)) for t in (queries, candidates))
    # the queries are the smaller side, so they are sent to the candidates' blocks
    asked = _blocks(queries, n_query, "query").withColumn("candidate", F.explode(F.sequence(F.lit(0), F.lit(n_candidate - 1))))
    pairs = _blocks(candidates, n_candidate, "candidate").drop("candidate_hashes").join(
        asked.withColumn("candidate", F.col("candidate").cast("long")), ["dim", "candidate"])
    pairs = pairs.repartition(min(n_query * n_candidate, 100_000), "dim", "candidate", "query")
    kind = pa.int64() if score_type == "long" else pa.float64()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = make()
        for batch in batches:
            for i in range(batch.num_rows):
                ids, values, asked_ids, hashes, asked_values = (
                    batch.column(c)[i].values.to_numpy(zero_copy_only=False)
                    for c in ("candidate_ids", "candidate_values", "query_ids", "query_hashes", "query_values"))
                q, c, score = searcher(ids, values.reshape(len(ids), -1), asked_ids, asked_values.reshape(len(asked_ids), -1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked_ids[q]), pa.array(hashes[q]), pa.array(ids[c]), pa.array(score, kind)],
                    ["query_id", "hash", "vec_id", "score"])

    found = pairs.mapInArrow(compare, f"query_id long, hash long, vec_id long, score {score_type}")
    best = Window.partitionBy("query_id", "hash").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def best(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, highest first, ties to the smaller id."""
    if len(score) > k:
        at = np.flatnonzero(score >= np.partition(score, len(score) - k)[len(score) - k])
        return at[np.lexsort((ids[at], -score[at]))][:k]
    return np.lexsort((ids, -score))
