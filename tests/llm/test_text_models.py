import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthwise.llm import language, quality
from monthwise.llm.language import Profiles, language_of_documents, most_frequent, ngrams
from monthwise.llm.quality import FEATURES, features, fit, good_documents, quality_of_documents


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_model_learns_a_pairwise_interaction():
    rng = np.random.default_rng(0)
    x = rng.uniform(size=(8000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)  # no single feature tells anything
    model = fit(x[:4000], y[:4000])
    assert (0, 1) in model.pairs
    assert ((model.predict(x[4000:]) > 0.5) == y[4000:]).mean() > 0.95


def test_model_without_rows_or_with_one_class():
    none = np.empty((0, len(FEATURES)))
    assert fit(none, np.empty(0)).predict(np.ones((2, len(FEATURES)))).tolist() == [0.5, 0.5]
    assert (fit(np.ones((50, 2)), np.ones(50)).predict(np.zeros((3, 2))) > 0.9).all()


def test_features_of_odd_texts_are_finite():
    for text in (None, b"", b"\n\n", "é".encode() * 300_000, bytes(range(256))):
        assert np.isfinite(features(text)).all()


@pytest.fixture()
def odd_folder(spark, scratch):
    rng = random.Random(4)
    words = {"xx": ["abba", "dada", "gaga"], "yy": ["prst", "krtk", "zmrz"], None: ["???"]}
    rows = []
    for i in range(300):
        lang = ("xx", "yy", None)[i % 3]
        text = " ".join(rng.choices(words[lang], k=50))
        rows.append((i, text.upper() + " !!!" if i % 2 else text, lang))
    rows += [(400, None, "xx"), (401, "", "yy"), (402, "123 ... 456", "xx"), (None, "dada", "xx"), (0, rows[0][1], "xx"), (403, "abba " * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("label", F.lit(0)).withColumn("score", F.lit("x"))
    docs.write.parquet(f"{scratch}/odd/documents.parquet")
    docs.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(0, 300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    for name in ("odd", "none"):
        labels.write.parquet(f"{scratch}/{name}/labels.parquet")
    return scratch


def test_quality_of_odd_documents(spark, odd_folder):
    rows = quality_of_documents(spark, f"{odd_folder}/odd").collect()
    assert len(rows) == 306 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    known = [r for r in rows if r["doc_id"] is not None and r["doc_id"] < 300]
    assert all(r["held_out"] == is_held_out(r["doc_id"]) and r["predicted"] == 1 - r["doc_id"] % 2 for r in known)
    assert quality_of_documents(spark, f"{odd_folder}/none").count() == 0

    docs, labels = (spark.read.parquet(f"{odd_folder}/odd/{t}.parquet") for t in ("documents", "labels"))
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.where("doc_id < 300 and doc_id % 2 = 0").count() == 151
    assert good_documents(docs, labels.limit(0)).count() == docs.count()


def test_language_of_odd_documents(spark, odd_folder):
    rows = language_of_documents(spark, f"{odd_folder}/odd").collect()
    assert len(rows) == 306 and all(0 <= r["score"] <= 1 for r in rows)
    expected = {400: "und", 401: "und", 402: "und", 403: "xx", None: "xx"} | {i: ("xx", "yy", "und")[i % 3] for i in range(300)}
    assert {r["doc_id"]: r["lang_pred"] for r in rows} == expected
    assert language_of_documents(spark, f"{odd_folder}/none").count() == 0


def test_ngrams_and_distance():
    grams = ngrams("Ab, b")
    text = {"".join(chr(g >> s & (2**21 - 1)) for s in (42, 21, 0) if g >> s) for g in grams.tolist()}
    assert text == {"a", "b", " a", "ab", "b ", " b", " ab", "ab ", " b "}
    profiles = Profiles({"b": most_frequent(ngrams("x")), "a": most_frequent(ngrams("x")), "c": most_frequent(ngrams("yz"))})
    assert profiles.nearest("X") == ("a", 1.0)
    assert profiles.nearest("q")[1] < 0.5


@pytest.mark.parametrize(("job", "truth", "least"), [(quality.quality_of_documents, "quality", 0.95), (language.language_of_documents, "lang", 0.95)])
def test_accuracy_on_held_out_documents(spark, sf001, job, truth, least):
    table = "labels" if truth == "quality" else "documents"
    known = spark.read.parquet(f"{sf001}/{table}.parquet").select("doc_id", F.col(truth).alias("truth"))
    got = job(spark, sf001).join(known, "doc_id").where("held_out and truth is not null")
    hit = F.col("predicted" if truth == "quality" else "lang_pred") == F.col("truth")
    assert got.agg(F.avg(hit.cast("double"))).first()[0] >= least
