"""Near-duplicate documents by SimHash: equal or almost equal 64-bit fingerprints."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.components import connected_components
from monthwise.llm.storage import numbered, stored, unused_name
from monthwise.runtime import read_table

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
#: Fingerprints in a tile; two tiles are compared at a time, so this bounds a task's memory.
TILE = 512
#: Tiles of equal population counts that a group of the tile join holds, so that frequent counts are split.
BAND = 16
#: The population count of a fingerprint is taken for each of its four 16-bit quarters.
QUARTERS = 4


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text: a bit is set if over half its shingles' hashes set it.

    Words are separated by ASCII white space and compared without the case of A-Z.  A text of
    fewer words than a shingle has one shingle, the whole sequence; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    ones, total = np.zeros(64, np.int64), len(words) - size + 1
    while (block := np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in itertools.islice(shingles, 65536)),
                                np.uint64)).size:
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of fingerprints; a null text counts as an empty one."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(text.cast("binary"))


def close_pairs(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``f`` that join all within ``radius`` bits.

    Fingerprints are laid out in tiles of equal population counts.  Two fingerprints that
    differ in r bits have quarter counts that differ by at most r in sum, so a tile is only
    compared with tiles that near; within a pair of tiles every pair is compared exactly.
    Tiles of the same counts are met in bands, so no task has all of them.
    Of the links found there, a spanning forest is returned: it joins the same fingerprints
    with fewer rows than there are fingerprints in the two tiles.
    """
    quarters = [F.bit_count(F.shiftrightunsigned("f", 16 * i).bitwiseAND(0xFFFF)) for i in range(QUARTERS)]
    keyed = prints.select("f", F.array(*quarters).alias("counts"))
    # at most 17^4 rows, whatever the number of documents
    sizes = keyed.groupBy("counts").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    tiles = (keyed.join(F.broadcast(sizes), "counts")
             .groupBy("counts", F.pmod(F.xxhash64("f"), "parts").alias("part"))
             .agg(F.collect_list("f").alias("prints")))
    tiles = stored(tiles, "tiles")
    steps = [s for s in itertools.product(range(-radius, radius + 1), repeat=QUARTERS)
             if sum(map(abs, s)) <= radius and s >= (0,) * QUARTERS]
    near = F.explode(F.array(*[F.array(*[F.lit(x) for x in s]) for s in steps]))
    n = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = (tiles.select(F.col("counts").alias("at"), F.col("part").alias("left_part"), F.col("prints").alias("left"),
                         near.alias("step"))
            .select(F.zip_with("at", "step", lambda x, y: x + y).alias("counts"), "at", "left_part", "left"))
    # one small row per existing combination of counts; tiles sent to any other stop here
    bands = tiles.groupBy("counts").agg(F.sequence(F.lit(0).cast("long"), F.floor(F.max("part") / BAND)).alias("bands"))
    left = left.join(F.broadcast(bands), "counts").withColumn("band", F.explode("bands")).drop("bands")
    right = tiles.withColumn("band", F.floor(F.col("part") / BAND))
    pairs = (left.repartition(n, "counts", "band").join(right.repartition(n, "counts", "band"), ["counts", "band"])
             .where((F.col("at") != F.col("counts")) | (F.col("left_part") <= F.col("part")))
             .select("left", F.col("prints").alias("right")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_forest(x, y, radius) for x, y in zip(batch["left"], batch["right"], strict=True)]
            if found:
                a, b = np.concatenate(found, axis=1)
                yield pd.DataFrame({"a": a, "b": b})

    return pairs.mapInPandas(compare, "a long, b long")


def _forest(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Links from each fingerprint to the smallest one it is joined with in this pair of tiles."""
    differ = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64)[None, :])
    i, j = np.nonzero(differ <= radius)
    linked = left[i] != right[j]
    nodes, ends = np.unique(np.concatenate([left[i[linked]], right[j[linked]]]), return_inverse=True)
    a, b = ends[:linked.sum()], ends[linked.sum():]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        x, y = root[a], root[b]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    hung = root != np.arange(len(nodes))
    return np.stack([nodes[hung], nodes[root[hung]]])


def near_duplicates(rows: DataFrame, id_col: str, radius: int = RADIUS) -> DataFrame:
    """``rows`` with a ``component_id``: the smallest id reachable over links of ``radius`` bits.

    ``rows`` has a ``fingerprint`` (long) and is read more than once, so it should be stored.
    Equal fingerprints are handled once however many rows carry them.  A repeated id has a
    component for each of its texts; a null id never names a component that has another id.
    """
    distinct = stored(rows.groupBy(F.col("fingerprint").alias("f")).agg(F.min(id_col).alias("least")), "prints")
    member = connected_components(close_pairs(distinct.select("f"), radius))
    joined = distinct.join(member, F.col("f") == F.col("node"), "left").select(
        "f", "least", F.coalesce("component", "f").alias("component"))
    named = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    named = joined.join(named, "component").select(F.col("f").alias("fingerprint"), "component_id")
    return rows.join(named, "fingerprint")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document.

    Columns: doc_id, fingerprint (16 hexadecimal digits), component_id (smallest document id of
    the group).  Documents without words, null texts among them, share fingerprint 0.
    """
    docs = read_table(spark, data_dir, "documents")
    rows = stored(docs.select("doc_id", fingerprints(F.col("text")).alias("fingerprint")), "fingerprints")
    return near_duplicates(rows, "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a single row of each group of near copies, that with the smallest id.

    All columns stay as they are.  Among rows that repeat that id, an arbitrary one stays.
    """
    row, mark = unused_name(docs, "row"), unused_name(docs, "fingerprint")
    held = numbered(docs.withColumn(mark, fingerprints(F.col(text_col))), "documents", row)
    rows = held.select(F.col(id_col).alias("id"), F.col(mark).alias("fingerprint"), F.col(row).alias("row"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))
    # groups are named by row number here, because ids may be null or repeated
    keep = near_duplicates(rows, "row").groupBy("component_id").agg(first.alias("first")).select(
        F.col("first.row").alias(row))
    return held.join(keep, row, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
