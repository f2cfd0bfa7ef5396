import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthwise.llm import vectors
from monthwise.llm.exact_search import SortedLists, nearest_scaled_vectors, top_inner_products
from monthwise.llm.permutation_index import PivotFiles, near_vectors, nearest_vectors
from monthwise.llm.vectors import vector_rows


def brute_force(queries, rows, k):
    out = {}
    for q, x in queries.items():
        scores = [(-sum(a * b for a, b in zip(x, y, strict=True)), i) for i, y in rows.items() if i != q and len(x) == len(y)]
        out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def by_query(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def table(spark, rows):
    return spark.createDataFrame(list(rows.items()), "id long, v array<double>")


def test_exact_search_with_many_ties_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 50)
    rng = np.random.default_rng(0)
    rows = {i: [float(x) for x in rng.integers(-3, 4, 6)] for i in range(300)}
    rows |= {300: [0.0] * 6, 301: [1.0] * 4, 302: [2.0] * 4}
    queries = {i: rows[i] for i in (0, 1, 2, 150, 299, 300, 301)}
    assert by_query(top_inner_products(table(spark, queries), table(spark, rows), 7)) == brute_force(queries, rows, 7)


def test_search_stops_early_when_the_bound_is_beaten():
    values = np.zeros((10_000, 3))
    values[:5, 0] = [50, 40, 30, 20, 10]
    lists = SortedLists(np.arange(10_000), values)
    lists.order[2_000:8_000] = 10**9  # no such row: reading the middle of a list fails
    rows, scores = lists.top(np.array([1.0, 0.0, 0.0]), own=0, k=3)
    assert rows.tolist() == [1, 2, 3] and scores.tolist() == [40, 30, 20]


def test_scores_beyond_double_precision_stay_exact():
    big = 2.0**40
    lists = SortedLists(np.arange(3), np.array([[big, 1.0], [big, 2.0], [big, 3.0]]))
    rows, scores = lists.top(np.array([big / 2**18, 1.0]), own=9, k=3)
    assert rows.tolist() == [2, 1, 0] and scores[0] - scores[2] == 2


@pytest.fixture()
def odd_vectors(spark):
    rows = [(20, [1.0, 0.5]), (20, [1.0, 0.5]), (40, None), (60, [1.0, None]), (80, [math.nan, 1.0]), (100, [math.inf, 0.0]),
            (1, [0.5, 0.5]), (2, [-0.01, 0.0]), (3, []), (None, [1.0, 1.0]), (120, [0.0, 0.0])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("id", F.lit("extra"))


def test_odd_vectors_take_no_part(odd_vectors):
    rows = vector_rows(odd_vectors, "vec_id", F.col("embedding"))
    assert sorted(r["id"] for r in rows.collect()) == [1, 2, 20, 120]


def test_odd_tables(spark, odd_vectors, scratch):
    odd_vectors.write.parquet(f"{scratch}/odd/embeddings.parquet")
    odd_vectors.limit(0).write.parquet(f"{scratch}/none/embeddings.parquet")
    exact = by_query(nearest_scaled_vectors(spark, f"{scratch}/odd"))
    assert exact == {20: [(1, 64 * 32 + 32 * 32), (120, 0), (2, -64)], 120: [(1, 0), (2, 0), (20, 0)]}
    assert {q: [i for i, _ in f] for q, f in by_query(nearest_vectors(spark, f"{scratch}/odd")).items()} == {20: [1, 2]}
    assert nearest_scaled_vectors(spark, f"{scratch}/none").count() == nearest_vectors(spark, f"{scratch}/none").count() == 0


def test_exact_search_of_a_table(spark, sf0001):
    source = spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").collect()
    rows = {i: [math.floor(64 * x) for x in v] for i, v in source}
    assert by_query(nearest_scaled_vectors(spark, sf0001)) == brute_force({i: v for i, v in rows.items() if i % 20 == 0}, rows, 20)


@pytest.mark.parametrize("lengths", [1.0, 3.0])
def test_permutation_index_recalls_nine_in_ten(spark, lengths):
    rng = np.random.default_rng(5)
    values = rng.normal(size=(6000, 64))
    values *= rng.uniform(1, lengths, 6000)[:, None] / np.linalg.norm(values, axis=1)[:, None]
    rows = table(spark, {i: v.tolist() for i, v in enumerate(values)}).cache()
    found = by_query(near_vectors(rows.where("id % 100 = 0"), rows, 20))
    hits = 0
    for q, got in found.items():
        scores = values @ values[q]
        assert np.allclose([s for _, s in got], [scores[i] for i, _ in got], rtol=1e-12)
        scores[q] = -np.inf
        hits += len({i for i, _ in got} & set(np.argsort(-scores)[:20].tolist()))
    assert len(found) == 60 and hits >= 0.9 * 20 * 60


def recall(spark, values, asked):
    """Share of the true best 20, ties to the smaller id, that are found for the rows ``asked``."""
    rows = table(spark, {i: v.tolist() for i, v in enumerate(values)}).cache()
    found = by_query(near_vectors(rows.where(F.col("id").isin(asked)), rows, 20))
    hits = 0
    for q in asked:
        scores = (values * values[q]).sum(1)
        scores[q] = -np.inf
        hits += len({i for i, _ in found[q]} & set(np.lexsort((np.arange(len(values)), -scores))[:20].tolist()))
    return hits / (20 * len(asked))


def test_large_groups_of_copies_cost_no_recall(spark):
    rng = np.random.default_rng(6)
    values = rng.normal(size=(6000, 64))
    values[::3] = values[0]
    values[1::3] = values[1] + 0.001 * rng.normal(size=(2000, 64))
    values /= np.linalg.norm(values, axis=1)[:, None]
    for first in range(3):
        assert recall(spark, values, list(range(first, 6000, 150))) >= 0.9


@pytest.mark.parametrize("every", [6000, 20])
def test_extremely_long_vectors_cost_no_recall(spark, every):
    rng = np.random.default_rng(7)
    values = rng.normal(size=(6000, 64))
    values /= np.linalg.norm(values, axis=1)[:, None]
    values[7::every] *= 1e9
    assert recall(spark, values, list(range(0, 6000, 100))) >= 0.9
    files = PivotFiles(np.arange(6000), values, values[:256])
    assert np.diff(files.starts).min() > 0, "a pivot is near no vector"


@pytest.mark.parametrize("search", [top_inner_products, near_vectors])
def test_differing_vectors_of_one_id_all_take_part(spark, search):
    given = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [0.0, 3.0]), (2, [2.0, 1.0]), (2, [5.0, 0.0])]
    rows = vector_rows(spark.createDataFrame(given, "id long, v array<double>"), "id", F.col("v"))
    found = search(rows.where("id = 1"), rows, 2).select("rank", "vec_id", "score").collect()
    assert sorted(map(tuple, found)) == [(1, 2, 3.0), (1, 2, 5.0), (2, 2, 0.0), (2, 2, 2.0)]
