"""Packing documents into training sequences of a fixed length, keeping like documents apart."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.simhash import fingerprints, near_duplicates
from monthwise.llm.storage import numbered, stored
from monthwise.llm.words import WORD, word_count
from monthwise.runtime import read_table

#: Words in a sequence.
CAPACITY = 2048
#: Pieces that are packed together, on average; bounds the memory and the search of a task.
GROUP = 4096
SEPARATOR = "\n\n"
#: Above every number of bins in a group.
MANY = 2**32


def best_fit(sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """The bin of each piece; no bin has two pieces of one source or of one cluster.

    Pieces come largest first.  The bins are kept in the order of their free space, each with a
    bitmap of the sources and one of the clusters it holds.  The search begins at the tightest
    bin with room and goes on to the next larger until one holds neither; else a bin is opened.
    Missing sources and clusters (-1) conflict with nothing.
    """
    order, out = np.argsort(-sizes, kind="stable"), np.empty(len(sizes), np.int64)
    free: list[int] = []  # free space * MANY + bin
    source_bits: list[int] = []
    cluster_bits: list[int] = []
    for i, size, source, cluster in zip(order.tolist(), sizes[order].tolist(), sources[order].tolist(), clusters[order].tolist(), strict=True):
        own_source, own_cluster = (1 << x if x >= 0 else 0 for x in (source, cluster))
        at = bisect_left(free, size * MANY)
        while at < len(free) and (source_bits[b := free[at] % MANY] & own_source or cluster_bits[b] & own_cluster):
            at += 1
        if at < len(free):
            room, b = divmod(free.pop(at), MANY)
            source_bits[b] |= own_source
            cluster_bits[b] |= own_cluster
        else:
            room, b = capacity, len(source_bits)
            source_bits.append(own_source)
            cluster_bits.append(own_cluster)
        insort(free, (room - size) * MANY + b)
        out[i] = b
    return out


def _packed(group: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """``group`` with the sequence of each piece and its place there."""
    codes = [pd.factorize(group[c])[0] for c in ("source", "cluster")]
    bins = best_fit(group["words"].to_numpy(), *codes, capacity)
    out = group.assign(sequence_id=group["deal"] * MANY + bins).sort_values(["sequence_id", "words"], ascending=[True, False], kind="stable")
    return out.assign(place=out.groupby("sequence_id")["words"].cumsum() - out["words"])


def dealt(pieces: DataFrame, number: int) -> DataFrame:
    """The ``number`` of pieces dealt evenly into groups, whatever key or source is frequent."""
    groups = max(1, -(-number // GROUP))
    return pieces.withColumn("deal", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))


def cluster_of(text: Column) -> Column:
    """A number shared by texts that differ in case and white space only."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")))


def packed_pieces(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The sequence of every piece of ``docs(doc_id, source, cluster, size)``; ``docs`` should be stored.

    A document longer than a sequence is cut into pieces, which fill sequences of their own but
    for the last.  One without words is a piece of no words.  Columns: doc_id, piece, first
    (word of the document), words, sequence_id, place (of its first word in the sequence).
    """
    last = F.greatest(F.ceil(F.col("size") / capacity) - 1, F.lit(0).cast("long"))
    pieces = docs.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), last))).withColumn("first", F.col("piece") * capacity)
    pieces = pieces.withColumn("words", F.least(F.col("size") - F.col("first"), F.lit(capacity)))
    pieces = dealt(pieces.select("doc_id", "source", "cluster", "piece", "first", "words"), pieces.count())
    schema = "doc_id long, piece long, first long, words long, sequence_id long, place long"
    columns = [c.split()[0] for c in schema.split(", ")]
    return pieces.groupBy("deal").applyInPandas(lambda g: _packed(g, capacity)[columns], schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into sequences of 2,048 words, one document of a source or group of near copies in each.

    Columns as in ``packed_pieces``.
    """
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    # lower() also evens out letters beyond A-Z, which fingerprints tell apart
    rows = numbered(docs.select("doc_id", "source", fingerprints(F.lower(text)).alias("fingerprint"), word_count(text).alias("size")), "sizes", "row")
    grouped = near_duplicates(rows, "row").withColumnRenamed("component_id", "cluster")
    return packed_pieces(stored(grouped.select("doc_id", "source", "cluster", "size"), "clusters"))


def sequences(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The texts of ``docs(doc_id, text, source)`` packed into sequences.

    Rows of one ``doc_id`` are kept apart, as a document may come once whole and once cut; near
    copies under other ids should be gone before.  Without an id, equal texts are kept apart.
    Columns: sequence_id, doc_ids, words, text (the pieces, parted by an empty line).  Texts
    without words are left out, as they add nothing to a sequence.
    """
    cut = rf"(?:[\x20\x09-\x0D]*+{WORD}+){{1,{capacity}}}+"
    doc_id = F.col("doc_id").cast("long")
    pieces = docs.select(doc_id.alias("doc_id"), "source", F.coalesce(doc_id, cluster_of(F.col("text"))).alias("cluster"),
                         F.explode(F.regexp_extract_all("text", F.lit(cut), F.lit(0))).alias("text"))
    # counted in the documents, as pieces with their texts would have to be cut twice or stored
    number = docs.agg(F.sum(F.ceil(word_count(F.col("text")) / capacity))).first()[0] or 0
    pieces = dealt(pieces.withColumn("words", word_count(F.col("text"))), number)

    def joined(group: pd.DataFrame) -> pd.DataFrame:
        bins = _packed(group, capacity).groupby("sequence_id", as_index=False)
        return bins.agg(doc_ids=("doc_id", list), words=("words", "sum"), text=("text", SEPARATOR.join))

    return pieces.groupBy("deal").applyInPandas(joined, "sequence_id long, doc_ids array<long>, words long, text string")
