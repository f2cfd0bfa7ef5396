import random

import xxhash
from pyspark.sql import functions as F

from monthwise.llm import simhash
from monthwise.llm.components import connected_components
from monthwise.llm.simhash import close_pairs, fingerprint, near_duplicate_documents, near_duplicates, one_of_each


def plain_fingerprint(text, size=3):
    """Bit by bit, as the definition reads."""
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius=2):
    """Smallest id reachable from each id over links of the given radius, by comparing all pairs."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if root[b] < root[a] and (prints[a] ^ prints[b]).bit_count() <= radius:
                    root[a], changed = root[b], True
    return root


def test_fingerprint_follows_the_definition():
    for text in ["", " \t\n", None, "one", "ONE two", "One Two three É é\u00a0x", "a b c d e f g h " * 50]:
        assert fingerprint(None if text is None else text.encode()) & (2**64 - 1) == plain_fingerprint(text)


def test_fingerprint_of_a_very_long_text():
    rng = random.Random(1)
    text = " ".join(rng.choice("abcdefgh") for _ in range(70_000))
    assert fingerprint(text.encode()) & (2**64 - 1) == plain_fingerprint(text)


def test_links_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    prints = {i: rng.getrandbits(64) for i in range(0, 200)}
    for i in range(200, 400):  # chains of near copies, and exact ones
        prints[i] = prints[rng.randrange(i)] ^ (1 << rng.randrange(64)) ^ rng.choice([0, 1 << rng.randrange(64), 7])
    signed = {i: p - 2**64 if p >= 2**63 else p for i, p in prints.items()}
    rows = spark.createDataFrame(list(signed.items()), "id long, fingerprint long")
    got = {r["id"]: r["component_id"] for r in near_duplicates(rows, "id").collect()}
    assert got == components(prints)


def test_many_tiles_of_equal_counts_meet_in_bands(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 4)
    monkeypatch.setattr(simhash, "BAND", 2)
    rng = random.Random(5)
    prints = {i: sum(1 << b for b in rng.sample(range(16), 3)) | 1 << rng.randrange(16, 26) for i in range(250)}
    rows = spark.createDataFrame(list(prints.items()), "id long, fingerprint long")
    for radius in (1, 2):
        got = {r["id"]: r["component_id"] for r in near_duplicates(rows, "id", radius).collect()}
        assert got == components(prints, radius)


def test_a_group_of_near_copies_is_not_expanded_into_pairs(spark):
    rows = [(sum(1 << b for b in range(9) if i >> b & 1),) for i in range(512)]
    links = close_pairs(spark.createDataFrame(rows, "f long"), radius=9)
    assert links.count() < 20 * len(rows)


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(100)] + [(200, 201), (201, 200), (300, 300)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(101)} | {200: 200, 201: 200}


def test_one_row_of_each_group_stays(spark):
    text = "the quick brown fox jumps over the lazy dog and runs away"
    rows = [(7, text, "a"), (3, text.upper(), "b"), (3, text.upper(), "b"), (9, "something else entirely here", "a"),
            (None, "another text without an id", "c"), (5, None, None), (4, "", "d"), (3, "the same id with a text of its own", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string").withColumn("fingerprint", F.lit("kept"))
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) + str(r["row"]) for r in kept.collect()) == ["3b", "3e", "4d", "9a", "Nonec"]
    assert one_of_each(docs.limit(0)).count() == 0


def test_documents(spark, sf0001):
    rows = near_duplicate_documents(spark, sf0001).collect()
    docs = dict(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    prints = {i: plain_fingerprint(t) for i, t in docs.items()}
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in rows} == components(prints)
