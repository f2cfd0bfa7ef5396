"""Allow and block lists for web addresses, looked up through a blocked Bloom filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.storage import stored
from monthwise.runtime import read_table

#: Host, start of the path, verdict.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Listed addresses per 64-bit block, bits that each sets, and the most blocks (8 MB of filter).
#: A longer list fills the blocks more; that lets more addresses through to the exact join.
PER_BLOCK = 6
BITS = 4
MOST_BLOCKS = 2**20
OWN_COLUMNS = {"host", "path", "rule", "verdict", "possible", "bloom", "lengths"}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of an address; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _place(key: Column, blocks: int) -> tuple[Column, Column]:
    """The block of a key and the bits that it sets there."""
    mask = F.lit(0).cast("long")
    other = F.xxhash64(key, F.lit("bits"))
    for i in range(BITS):
        bit = F.shiftrightunsigned(other, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"), mask


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """One row with the filter of ``keys(key)`` as an array of ``blocks`` longs."""
    block, mask = _place(F.col("key"), blocks)
    empty = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"), F.lit(0).cast("long").alias("mask"))
    words = keys.select(block.alias("block"), mask.alias("mask")).union(empty).groupBy("block").agg(F.bit_or("mask").alias("mask"))
    return words.agg(F.transform(F.array_sort(F.collect_list(F.struct("block", "mask"))), lambda x: x["mask"]).alias("filter"))


def judge(urls: DataFrame, url_col: str, listed: DataFrame) -> DataFrame:
    """``urls`` with host, path, rule and verdict by ``listed(host, path, verdict)``.

    A listed address fits its host and all subdomains if the path starts with its own; the
    longest wins, then the one with the longer host.  What no listed address fits is allowed,
    with a null rule.  Columns of ``urls`` named like those used here are left out.

    All addresses that could be listed for a url are made from it: each parent host with each
    start of the path that is as long as a listed path.  The filter removes nearly all of them.
    The rest go to an exact join, once per distinct combination, so hot hosts cost nothing there.
    """
    rules = stored(listed.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict").dropDuplicates(["rule"]), "rules")
    blocks = min(MOST_BLOCKS, max(1, -(-rules.count() // PER_BLOCK)))
    bloom = bloom_filter(rules.select(F.col("rule").alias("key")), blocks).scalar()
    lengths = listed.agg(F.array_sort(F.collect_set(F.length("path")))).scalar()

    host, path = host_and_path(F.col(url_col))
    # the optimiser folds these two columns into the expressions that use them, as constants
    others = [F.col(f"`{c}`") for c in urls.columns if c.lower() not in OWN_COLUMNS]
    seen = urls.select(*others, host.alias("host"), path.alias("path"), bloom.alias("bloom"), lengths.alias("lengths"))
    parents = F.transform(F.sequence(F.lit(1), F.size(F.split("host", r"\."))), lambda i: F.call_function("substring_index", F.col("host"), F.lit("."), -i))
    starts = F.transform(F.filter("lengths", lambda n: n <= F.length("path")), lambda n: F.col("path").substr(F.lit(1), n))
    keys = F.flatten(F.transform(parents, lambda h: F.transform(starts, lambda p: F.concat(h, p))))

    def possible(key: Column) -> Column:
        block, mask = _place(key, blocks)
        return F.get("bloom", block).bitwiseAND(mask) == mask

    seen = seen.withColumn("possible", F.when(F.col("host") != "", F.filter(keys, possible)).otherwise(F.array().cast("array<string>"))).drop("bloom", "lengths")
    combinations = seen.select("possible").where(F.size("possible") > 0).distinct()
    exact = combinations.select("possible", F.explode("possible").alias("rule")).join(rules, "rule")
    longest = F.max(F.struct(F.length("rule").alias("length"), "host_length", "rule", "verdict"))
    ruled = exact.groupBy("possible").agg(longest.alias("best")).select("possible", "best.rule", "best.verdict")
    return seen.join(ruled, "possible", "left").drop("possible").withColumn("verdict", F.coalesce("verdict", F.lit("allow")))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page.

    Columns: page_id, host, path, rule (host and start of the path, or null), verdict (allow or block).
    """
    listed = spark.createDataFrame(list(RULES), "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge(pages, "url", listed).select("page_id", "host", "path", "rule", "verdict")
