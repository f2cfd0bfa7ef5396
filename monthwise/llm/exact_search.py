"""Exact top-k inner products by the threshold algorithm over sorted component lists."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.vectors import best, search, vector_rows
from monthwise.runtime import read_table

TOP = 20
SCALE = 64
QUERY_EVERY = 20
#: Below this bound on a score, double precision holds every sum of integer products exactly.
EXACT = 2.0**53
LONGS = np.iinfo(np.int64)


class SortedLists:
    """A block's vectors with the order of their rows by each component."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.order = np.argsort(values, axis=0, kind="stable")
        self.largest = np.abs(values).max()

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``k`` highest inner products with ``query``, leaving out id ``own``.

        Reads all lists in parallel from the end that the query's sign favours, and scores
        each row where it is first met.  No unread row can score above the inner product of
        the query with the values last read; once the k-th score beats that, the search ends.
        """
        n, dim = self.values.shape
        values = self.values
        if np.abs(query).sum() * self.largest >= EXACT:
            values, query = values.astype(object), np.array([int(x) for x in query], dtype=object)
            values = np.frompyfunc(int, 1, 1)(values)
        unseen, lists = self.ids != own, np.arange(dim)
        rows, scores = np.empty(0, np.int64), np.empty(0, values.dtype)
        depth, step = 0, max(k // 2, n // (2 * dim), 1)
        while depth < n and unseen.any():
            end = min(n, depth + step)
            met = np.zeros(n, bool)
            met[np.where(query > 0, self.order[n - end:n - depth], self.order[depth:end])] = True
            new = np.flatnonzero(met & unseen)
            unseen &= ~met
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, values[new] @ query if 2 * len(new) < n else (values @ query)[new]])
            keep = best(scores, self.ids[rows], k)
            rows, scores = rows[keep], scores[keep]
            last = values[np.where(query > 0, self.order[n - end], self.order[end - 1]), lists]
            if len(rows) == k and scores[-1] > last @ query:
                break
            depth, step = end, 2 * step
        return rows, scores


def threshold_search(k: int):
    """A searcher for blocks that builds the lists of a candidate block once per block met."""

    def search_block(ids, values, asked_ids, asked):
        lists = SortedLists(ids, values)
        found = [lists.top(q, own, k) for q, own in zip(asked, asked_ids, strict=True)]
        scores = np.concatenate([s for _, s in found])
        if scores.dtype == object:
            scores = np.array([min(max(int(s), LONGS.min), LONGS.max) for s in scores], dtype=np.int64)
        return (np.repeat(np.arange(len(found)), [len(r) for r, _ in found]), np.concatenate([r for r, _ in found]),
                scores.astype(np.int64))

    return search_block


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` highest integer inner products of each of ``queries(id, v)`` with ``candidates(id, v)``.

    Components are whole numbers held as doubles.  A query never meets the row of its own id;
    ties go to the smaller id; a score beyond the range of a long is set to its end.
    """
    return search(queries, candidates, k, lambda: threshold_search(k), "long")


def nearest_scaled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth vector with all others.

    Each component x counts as floor(64 x).  Vectors that are null, empty or hold a null or
    non-finite component take no part, and only vectors of equal length meet.  Columns:
    query_id, rank (from 1), vec_id, score.
    """
    table = read_table(spark, data_dir, "embeddings")
    scaled = vector_rows(table, "vec_id", F.col("embedding"), lambda v: F.transform(v, lambda x: F.floor(x * SCALE).cast("double")))
    return top_inner_products(scaled.where(F.col("id") % QUERY_EVERY == 0), scaled)
