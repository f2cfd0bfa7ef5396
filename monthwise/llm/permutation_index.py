"""Approximate nearest vectors by the order in which they see a set of pivots."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.vectors import best, search, vector_rows
from monthwise.runtime import read_table

TOP = 20
QUERY_EVERY = 20
#: Vectors drawn as pivots, over all rows; this bounds what reaches the driver and each task.
PIVOTS = 256
#: Nearest pivots under which a vector is posted, and those whose lists a query reads.
POSTED = 64
READ = 32
#: Share of a block, best footrule distance first, whose inner products are computed at once.  The
#: rows ranked grow by half at a time until the new ones bring nothing into the best.
RERANKED = 0.25
#: Share of a block, longest vectors first, whose inner products are always computed.
LONG = 1 / 64


class PivotFiles:
    """Inverted files of a block: for each pivot, the rows near it and the place it takes in their order.

    The largest inner product with vectors of unequal length is the smallest angle once each
    vector gets a further component that brings it to one common length.  That is the length of
    the longest vector but for a few, which every query is compared with; so some vectors of
    extreme length do not make all others look alike.
    """

    def __init__(self, ids: np.ndarray, values: np.ndarray, pivots: np.ndarray):
        self.ids, self.values = ids, values
        lengths = np.linalg.norm(values, axis=1)
        by_length = np.argsort(lengths, kind="stable")
        usual = len(values) - int(LONG * len(values)) - 1
        self.long, common = by_length[usual:], lengths[by_length[max(usual - 1, 0)]]
        self.pivots = shortened(pivots, common)
        self.posted = min(POSTED, len(pivots))
        near = nearest_pivots(shortened(values, common), self.pivots, self.posted, common)
        by_pivot = np.argsort(near, axis=None, kind="stable")
        self.rows, self.places = by_pivot // self.posted, (by_pivot % self.posted).astype(np.int32)
        self.starts = np.searchsorted(near.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def top(self, query: np.ndarray, order: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``k`` largest inner products found; ``order`` holds the query's nearest pivots."""
        # the footrule distance, less what a row that is in none of the lists has
        distance = np.zeros(len(self.ids), np.int32)
        for place, pivot in enumerate(order):
            span = slice(self.starts[pivot], self.starts[pivot + 1])
            distance[self.rows[span]] += np.abs(self.places[span] - place) - self.posted
        distance[self.long] = -self.posted * (len(order) + 1)
        nearest = np.sort(distance)
        rows, scores = np.empty(0, np.int64), np.empty(0)
        done, wanted = np.iinfo(np.int32).min, len(self.long) + max(10 * k, int(RERANKED * len(distance)) + 1)
        while done < nearest[-1]:
            # rows of equal distance are ranked together, so that none is left out by chance
            reach = nearest[min(wanted, len(nearest)) - 1]
            new = np.flatnonzero((distance > done) & (distance <= reach) & (self.ids != own))
            met = len(rows)
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, products(self.values[new], query)])
            keep = best(scores, self.ids[rows], k)
            rows, scores = rows[keep], scores[keep]
            if met == k and (keep < met).all():
                break
            done, wanted = reach, np.searchsorted(nearest, reach, "right") * 3 // 2 + 1
        return rows, scores


def products(values: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products that are equal for equal rows, which a matrix product does not promise."""
    return np.einsum("ij,j->i", values, query)


def shortened(values: np.ndarray, most: float) -> np.ndarray:
    """``values`` with those longer than ``most`` brought to that length."""
    lengths = np.linalg.norm(values, axis=1)
    return values * (most / np.maximum(lengths, most or 1.0))[:, None]


def nearest_pivots(values: np.ndarray, pivots: np.ndarray, n: int, common: float | None = None) -> np.ndarray:
    """The ``n`` pivots of the largest inner product with each row, best first.

    With ``common``, rows and pivots have a further component that brings them to this length.
    Its product is sqrt(common^2 - |v|^2) sqrt(common^2 - |p|^2); the part that is the same for all
    pivots is left out, as next to it the differences of short vectors would be rounded away.
    """
    closeness = values @ pivots.T
    if common:
        squares = [(x**2).sum(1) for x in (values, pivots)]
        rest, pivot_rest = (np.sqrt(np.maximum(0, common**2 - x)) for x in squares)
        closeness -= np.outer(rest, squares[1] / (common + pivot_rest))
    return np.argsort(-closeness, axis=1, kind="stable")[:, :n]


def permutation_search(pivots: dict[int, np.ndarray], k: int):
    def search_block(ids, values, asked_ids, asked):
        # a vector length that no pivot has is rare: its blocks are compared in full
        own = pivots.get(values.shape[1], values)
        files = PivotFiles(ids, values, own)
        orders = nearest_pivots(asked, files.pivots, min(READ, files.posted))
        found = [files.top(*x, k) for x in zip(asked, orders, asked_ids, strict=True)]
        return (np.repeat(np.arange(len(found)), [len(r) for r, _ in found]), np.concatenate([r for r, _ in found]),
                np.concatenate([s for _, s in found]))

    return search_block


def near_vectors(queries: DataFrame, candidates: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` largest inner products found for each of ``queries(id, v)`` among ``candidates(id, v)``.

    Every candidate is indexed.  The pivots are the ``PIVOTS`` differing vectors with the smallest
    hash of their first id.  Scores are exact; a query never meets the row of its own id.
    """
    drawn = candidates.groupBy("v").agg(F.min("id").alias("id")).orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    by_length: dict[int, list] = {}
    for row in drawn:
        by_length.setdefault(len(row["v"]), []).append(row["v"])
    pivots = {dim: np.array(rows) for dim, rows in by_length.items()}
    return search(queries, candidates, k, lambda: permutation_search(pivots, k), "double")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20 near neighbours of every twentieth vector among all others, by inner product.

    Vectors that are null, empty, zero or hold a null or non-finite component take no part,
    and only vectors of equal length meet.  Columns: query_id, rank (from 1), vec_id, score.
    """
    rows = vector_rows(read_table(spark, data_dir, "embeddings"), "vec_id", F.col("embedding"))
    rows = rows.where(F.exists("v", lambda x: x != 0))
    return near_vectors(rows.where(F.col("id") % QUERY_EVERY == 0), rows)
