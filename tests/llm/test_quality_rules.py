import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from monthwise.llm import quality_rules as Q

PROSE = " ".join(f"Word{i} follows w{i}ord gladly{i}." for i in range(20))


def counted(text):
    """The measures by plain Python."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \t\n", "one", "a b", "a a a", "a a a a", "a b c a b c", "a b c x a b c b c x", "é ünï 𝒳  x", "a\n\na\n b\r\nb\r\n",
             "# * $ % & | < >", PROSE, PROSE, PROSE + " same line again" * 30, PROSE.upper(), " ".join("##" + w for w in PROSE.split()),
             "\n".join([PROSE] + ["Seen before."] * 40), "1 2 3 4 5 6. " * 3 + " ".join(map(str, range(60))), "x y z " * 20_000]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_measures_equal_plain_counting(docs):
    for row in docs.select("doc_id", "text", Q.measures(F.col("text")).alias("m")).collect():
        assert tuple(row.m) == counted(row.text), row.doc_id


def test_verdicts(docs):
    found = {row.doc_id: row for row in Q.judged(docs).collect()}
    assert len(found) == docs.count()
    assert all(found[i].base_failed for i in (*range(12), 14, 19))
    assert not found[12].base_failed and found[12].rejected_by is None and found[13].rejected_by is None
    assert all(found[i].rejected_by for i in (15, 16, 17, 18))


def test_order_decides_cost_and_not_the_verdict(spark, docs, monkeypatch):
    def kept():
        return {row.doc_id for row in Q.kept_documents(docs).collect()}

    first = kept()
    monkeypatch.setattr(Q, "by_worth", lambda sample, rules: list(reversed(rules)))
    assert kept() == first == {12, 13}


def test_rules_that_reject_more_for_their_cost_come_first(spark):
    rows = spark.range(1000).withColumn("text", F.repeat(F.lit("a b "), 2000)).cache()
    rules = [Q.Rule("never", F.col("id") < 0), Q.Rule("slow", (F.regexp_count(F.repeat("text", F.lit(60)), F.lit("a b")) > 0) & (F.col("id") < 500)),
             Q.Rule("implied", F.col("id") < 400), Q.Rule("quick", F.col("id") < 500)]
    assert [rule.name for rule in Q.by_worth(rows, rules)][0] == "quick"


def test_empty_table_and_clashing_columns(docs):
    extra = docs.select("*", F.lit(1).alias("Measures"), F.lit("x").alias("rejected_by"), F.lit(2).alias("a.b"))
    assert Q.kept_documents(extra).columns == extra.columns
    assert Q.kept_documents(extra).count() == 2
    assert Q.kept_documents(extra.limit(0)).count() == 0
