import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from monthwise.llm import fixity
from monthwise.llm.fixity import audit, placed, warc_record
from monthwise.llm.packing import best_fit, packed_documents, sequences


def tightest(sizes, sources, clusters, capacity):
    """Best fit by looking at every bin."""
    bins, out = [], [None] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [(capacity - sum(sizes[j] for j in b), n) for n, b in enumerate(bins)
                if sum(sizes[j] for j in b) + sizes[i] <= capacity
                and not any(sources[i] == sources[j] >= 0 or clusters[i] == clusters[j] >= 0 for j in b)]
        if not fits:
            bins.append([])
        out[i] = min(fits)[1] if fits else len(bins) - 1
        bins[out[i]].append(i)
    return out


def test_best_fit_equals_a_search_of_all_bins():
    rng = random.Random(0)
    for _ in range(30):
        n = rng.randrange(1, 120)
        sizes = [rng.choice([0, 1, 3, 10, rng.randrange(101), 100]) for _ in range(n)]
        sources, clusters = ([rng.choice([-1, 0, 0, 0, *range(k)]) for _ in range(n)] for k in (9, 40))
        assert best_fit(np.array(sizes), np.array(sources), np.array(clusters), 100).tolist() == tightest(sizes, sources, clusters, 100)


def write_documents(spark, scratch):
    rng = random.Random(1)
    rows = [(i, " ".join(f"t{i}w{j}" for j in range(rng.randrange(1, 900))), rng.choice(["hot", "hot", f"s{i % 40}", None])) for i in range(300)]
    rows += [(1000 + i, "The same  text\nfor all", f"s{i}") for i in range(50)] + [(2000, " long\t" + "word \n" * 5000, "hot"), (2001, None, "hot"), (2002, " ", None), (None, "no id", "hot")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("words", F.lit("x")).withColumn("deal", F.lit(1))
    docs.write.parquet(f"{scratch}/documents.parquet")
    return docs, rows


def test_documents_are_packed_whole_and_apart(spark, scratch):
    docs, rows = write_documents(spark, scratch)
    pieces = packed_documents(spark, scratch).collect()
    size = {i: len((t or "").split()) for i, t, _ in rows}
    total, bins = Counter(), defaultdict(list)
    for p in pieces:
        total[p["doc_id"]] += p["words"]
        bins[p["sequence_id"]].append(p)
        assert p["first"] == 2048 * p["piece"]
    assert dict(total) == size
    source = {i: s for i, _, s in rows}
    for b in bins.values():
        b.sort(key=lambda p: (p["place"], p["words"]))
        assert [p["place"] for p in b] == [sum(q["words"] for q in b[:i]) for i in range(len(b))] and sum(p["words"] for p in b) <= 2048
        assert max(Counter(source[p["doc_id"]] for p in b if source[p["doc_id"]]).values(), default=0) <= 1
        assert sum(1000 <= (p["doc_id"] or 0) < 1050 for p in b) <= 1

    made = sequences(docs).collect()
    assert Counter(w for r in made for w in r["text"].split()) == Counter(w for _, t, _ in rows for w in (t or "").split())
    assert all(r["words"] == len(r["text"].split()) <= 2048 for r in made)
    assert sequences(docs.limit(0)).count() == 0


def test_near_copies_and_repeats_are_kept_apart(spark, scratch):
    text = " ".join(f"w{i}" for i in range(900))
    form = "doc_id long, text string, source string"
    spark.createDataFrame([(1, text, None), (2, text + "\n", None), (3, text + " more", None)], form).write.parquet(f"{scratch}/documents.parquet")
    assert len({p["sequence_id"] for p in packed_documents(spark, scratch).collect()}) == 3
    repeats = spark.createDataFrame([(1, text, None), (1, text[:2000], None), (None, text, None), (None, text + "\n", None)], form)
    assert sequences(repeats.where("doc_id = 1")).count() == sequences(repeats.where("doc_id is null")).count() == 2


def test_audit_finds_exactly_the_damage(spark, monkeypatch):
    monkeypatch.setattr(fixity, "LEAF_BYTES", 500)
    monkeypatch.setattr(fixity, "FILE_BYTES", 20_000)
    pages = spark.range(400).select("id", warc_record(F.concat(F.lit("http://a/"), "id"), F.repeat(F.lit("é"), (F.col("id") % 90).cast("int"))).alias("record"))
    rows = placed(pages.withColumn("length", F.octet_length("record")), "id", "length").select("file", "offset", F.sha2("record", 256).alias("digest")).collect()
    assert len({r["file"] for r in rows}) > 1 and len({(r["file"], r["offset"]) for r in rows}) == 400
    rng, copies, expected = random.Random(6), [], {}
    for r in rows:
        held = {name: r["digest"] for name in "abc"}
        kind = rng.randrange(40)
        if kind == 0:
            held["b"] = "altered"
        elif kind == 1:
            del held["c"]
        elif kind == 2:
            held |= {"a": "x", "b": "y"}
        if kind < 3:
            expected[r["file"], r["offset"]] = ((r["digest"], ["b"]), (r["digest"], ["c"]), (None, ["a", "b", "c"]))[kind]
        copies += [(name, r["file"], r["offset"], digest) for name, digest in held.items()]
    copies += copies[:50] + [("a", 0, 10**7, "only in a")]
    expected[0, 10**7] = (None, ["a", "b", "c"])
    records = spark.createDataFrame(copies, "replica string, file long, offset long, digest string").withColumn("node", F.lit(1))
    assert {(r["file"], r["offset"]): (r["digest"], r["damaged"]) for r in audit(records).collect()} == expected
    assert audit(records.where("replica = 'a'")).count() == audit(records.limit(0)).count() == 0


def test_unreadable_records_are_damage(spark):
    held = {0: ("x", "x", "x"), 1: ("x", None, "x"), 2: (None, None, None), 3: ("x", None, None)}
    rows = [(name, 0, at, digest) for at, digests in held.items() for name, digest in zip("abc", digests, strict=True)]
    found = audit(spark.createDataFrame(rows, "replica string, file long, offset long, digest string")).collect()
    assert {r["offset"]: (r["digest"], r["damaged"]) for r in found} == {
        1: ("x", ["b"]), 2: (None, ["a", "b", "c"]), 3: (None, ["a", "b", "c"])}


def test_record_of_nulls(spark):
    record = spark.range(1).select(warc_record(F.lit(None).cast("string"), F.lit(None).cast("string"))).first()[0]
    assert record.endswith("Content-Length: 0\r\n\r\n\r\n\r\n")
