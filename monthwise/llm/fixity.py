"""Fixity audit of web archive replicas by hash trees over ranges of file offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.storage import stored

#: Bytes of a file below one leaf of its tree, and children of a node.
LEAF_BYTES = 2**18
FANOUT = 16
#: Bytes of an archive file, on average.
FILE_BYTES = 2**30


def warc_record(url: Column, content: Column) -> Column:
    """A WARC response record: header lines, an empty line, the content and two line ends.

    A null address or content counts as empty.
    """
    content, url = F.coalesce(content, F.lit("")), F.coalesce(url, F.lit(""))
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Length: "),
                    F.octet_length(content).cast("string"), F.lit("\r\n\r\n"), content, F.lit("\r\n\r\n"))


def placed(records: DataFrame, id_col: str, length_col: str) -> DataFrame:
    """``records`` with the archive ``file`` and the ``offset`` that each is written at.

    Records go to files by a hash of their id and follow one another in the order of ids.
    """
    total = records.agg(F.sum(length_col)).first()[0] or 0
    file = F.pmod(F.xxhash64(id_col), F.lit(total // FILE_BYTES + 1))
    before = Window.partitionBy("file").orderBy(id_col, length_col).rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("file", file).withColumn("offset", F.coalesce(F.sum(length_col).over(before), F.lit(0)))


def _parent(level: DataFrame, order: str, span: int) -> DataFrame:
    """One node for each ``span`` of ``order``, hashed over its children in order; null if a child is."""
    children = F.array_sort(F.collect_list(F.struct(order, "digest")))
    joined = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c[order], c["digest"])), ",")
    return level.groupBy("replica", "file", F.floor(F.col(order) / span).alias("node")).agg(
        F.when(F.count("digest") == F.count("*"), F.sha2(joined, 256)).alias("digest"))


def audit(records: DataFrame) -> DataFrame:
    """The records on which replicas of an archive disagree.

    ``records(replica, file, offset, digest)`` holds every record of every replica.  Each file
    of a replica gets a tree: leaves hash the records of a range of offsets, further nodes hash
    ranges of ranges.  Roots are compared first, then only the children of nodes that differ,
    down to the records.  Columns: file, offset, digest (that most replicas have; null in a
    tie), damaged (replicas that have another or none; in a tie all).  Rows repeated in full
    count once; a replica with two digests for one place is damaged there, and so is one
    whose digest is null, as of a record that cannot be read.
    """
    records = stored(records.select("replica", "file", "offset", "digest").distinct(), "records")
    replicas, furthest = records.agg(F.array_sort(F.collect_set("replica")), F.max("offset")).first()
    levels = [stored(_parent(records, "offset", LEAF_BYTES), "tree")]
    nodes = (furthest or 0) // LEAF_BYTES + 1
    while nodes > 1:
        levels.append(stored(_parent(levels[-1], "node", FANOUT), "tree"))
        nodes = -(-nodes // FANOUT)

    def differing(level: DataFrame, key: str) -> DataFrame:
        seen = level.groupBy("file", key).agg(
            F.count_distinct("digest").alias("kinds"), F.count("digest").alias("known"), F.count("*").alias("n"))
        alike = (F.col("kinds") == 1) & (F.col("known") == len(replicas)) & (F.col("n") == len(replicas))
        return seen.where(~alike).select("file", key)

    bad = differing(levels[-1], "node")
    for level in reversed(levels[:-1]):
        below = level.withColumn("parent", F.floor(F.col("node") / FANOUT))
        bad = differing(below.join(bad.withColumnRenamed("node", "parent"), ["file", "parent"], "left_semi"), "node")
    suspects = records.withColumn("node", F.floor(F.col("offset") / LEAF_BYTES)).join(bad, ["file", "node"], "left_semi")
    suspects = suspects.join(differing(suspects, "offset"), ["file", "offset"], "left_semi")

    votes = suspects.groupBy("file", "offset", "digest").agg(F.collect_set("replica").alias("having"))
    rank = F.when(F.col("digest").isNull(), 0).otherwise(-F.size("having")).alias("rank")
    found = votes.groupBy("file", "offset").agg(F.array_sort(F.collect_list(F.struct(rank, "digest", "having"))).alias("votes"))
    first = F.get("votes", F.lit(0))
    most = (-first["rank"] * 2 > len(replicas))
    double = F.flatten(F.transform(F.slice("votes", 2, len(replicas) + 1), lambda v: v["having"]))
    everyone = F.array(*[F.lit(r) for r in replicas]) if replicas else F.array().cast("array<string>")
    damaged = F.filter(everyone, lambda r: ~F.array_contains(first["having"], r) | F.array_contains(double, r))
    return found.select("file", "offset", F.when(most, first["digest"]).alias("digest"), F.when(most, damaged).otherwise(everyone).alias("damaged"))
