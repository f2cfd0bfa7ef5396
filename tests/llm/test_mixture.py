from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from monthwise.llm import mixture
from monthwise.llm.mixture import mixed_documents, mixture_of_documents, slots, targets


def shared(sizes, weights=(5, 2, 1), most=3):
    """Targets by sharing out the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full)
        out = {s: most * sizes[s] if s in full else left * weight[s] / rest for s in names}
        over = {s for s in names if s not in full and out[s] > most * sizes[s] + 1e-9}
        if not over:
            return out
        full |= over


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 1000, "c": 5, "d": 700, None: 3}, {"a": 0, "é": 10, "z": 10_000}, {"only": 7}, {"a": 0},
])
def test_targets(spark, sizes):
    rows = targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r["source"]: r["target"] for r in rows} == pytest.approx(shared(sizes))


def test_blocks_are_taken_evenly_and_shards_drawn_at_random(spark, monkeypatch):
    monkeypatch.setattr(mixture, "SHARD_BLOCKS", 100)
    size = 1024 * 500 + 10
    sources = spark.createDataFrame([(0, size, 2.5 * size), (1, 300, 700.0), (2, 0, 0.0)], "s long, source_size long, target double")
    taken = slots(sources).collect()
    for s, target in ((0, round(2.5 * size)), (1, 700)):
        assert sum(r["words"] for r in taken if r["s"] == s) == target
    counts, shards = defaultdict(int), defaultdict(int)
    for r in taken:
        counts[r["s"], r["block"]] += 1
        shards[r["shard"]] += r["s"] == 0
    assert {n for (s, _), n in counts.items() if s == 0} == {2, 3}
    assert min(shards.values()) > 60 and max(shards.values()) < 140 and len(set(shards.values())) > 3


def test_every_source_has_its_own_permutation(spark):
    sources = spark.createDataFrame([(s, 1024 * 190, 1024.0 * 190) for s in range(6)], "s long, source_size long, target double")
    orders = defaultdict(list)
    for r in slots(sources).orderBy("s", "place").collect():
        orders[r["s"]].append(r["block"])
    assert all(sorted(x) == list(range(190)) for x in orders.values())
    assert len({(x[1] - x[0]) % 190 for x in orders.values()}) > 3


@pytest.fixture()
def docs(spark):
    words = [f"w{i}" for i in range(3000)]
    rows = [(i, " ".join(words[:1 + 37 * i % 90]), "abc"[i % 3] if i % 7 else None, 5) for i in range(300)]
    rows += [(900, " \n" + "\t".join(words) + " ", "b", 1), (901, None, "b", None), (902, "  ", "a", 2), (None, "no id", "c", 5), (5, "again", "c", 5), (5, "again", "c", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long").withColumn("row", F.lit(1)).withColumn("size", F.lit("x"))


def test_every_source_meets_its_target(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = mixture_of_documents(spark, scratch).collect()
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5_000)  # the same files read by more tasks
    again = mixture_of_documents(spark, scratch).collect()
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)
    assert len(rows) == 306 and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    by_target = defaultdict(int)
    for r in rows:
        by_target[r["target"]] += r["taken"]
    assert all(abs(taken - target) <= 1 for target, taken in by_target.items())


def test_mixed_texts_hold_the_words_taken(spark, docs):
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    count = lambda text: len((text or "").split())
    taken, sizes = defaultdict(int), defaultdict(int)
    originals = defaultdict(set)
    for r in docs.collect():
        sizes[r["source"]] += count(r["text"])
        originals[r["doc_id"]].add(r["text"])
    for r in mixed.collect():
        taken[r["source"]] += count(r["text"])
        if r["text"] not in originals[r["doc_id"]]:
            assert r["n_chars"] == len(r["text"]) and any(r["text"].split()[0] in (t or "") for t in originals[r["doc_id"]])
    wanted = shared(dict(sizes))
    assert all(abs(taken[s] - wanted[s]) <= 1 for s in sizes)
    assert mixed_documents(docs.limit(0)).count() == 0
