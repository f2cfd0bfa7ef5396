"""Mixing the sources of a corpus to target weights, in blocks of a fixed number of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.llm.storage import numbered, place_in_files, stored, unused_name
from monthwise.llm.words import word_count, word_slices
from monthwise.runtime import read_table

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096
SEED = 17
#: Rows whose running word count one task works out.
BUCKET_ROWS = 4_000
#: Block numbers that one row is turned into at a time, so that a large source is spread over tasks.
SPREAD = 10_000
#: Random steps tried for a source; the first without a common divisor with its number of blocks
#: permutes them.  Sources have at most 3e9 blocks, so that products stay within a long.
STEPS = 64


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``sizes(source, source_size)`` with the number ``s`` and the ``target`` words of each source.

    Sources in code-point order, null last, take the weights in turn and share the sum of all
    sizes by weight.  A target stops at ``most`` times its source's size; what is left over is
    shared again among the others.  In the order in which sources reach that limit, the level
    (words per unit of weight) is the first one that the source at hand can hold.  The table has
    one row per source of the mix, so its ordering takes one small task.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("s") % len(weights) + 1).cast("int"))
    rows = (sizes.withColumn("s", F.row_number().over(by_name) - 1).withColumn("weight", weight)
            .withColumn("most", F.col("source_size") * F.lit(float(most))))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "s")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) - before) / open_weight)
    # levels fall until the first that holds, so that one is the smallest below its source's limit
    rows = rows.withColumn("place", F.row_number().over(by_limit))
    holds = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("place", "level"))
    level = F.min(holds).over(everything)["level"]
    return rows.select("source", "source_size", "s", F.least("most", F.coalesce(level * F.col("weight"), "most")).alias("target"))


def offsets(rows: DataFrame, key: str) -> DataFrame:
    """``rows(s, size, key, ...)`` with ``start``: where each begins when its source's rows are laid end to end.

    Rows are dealt into buckets by the hash of ``key``.  Running sums over a bucket's rows and
    over the buckets of a source give the start, so no task sees a whole source.
    """
    n = max(1, -(-rows.count() // BUCKET_ROWS))
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64(F.lit(SEED), key), F.lit(n)))
    before = Window.partitionBy("s").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = dealt.groupBy("s", "bucket").agg(F.sum("size").alias("words")).select(
        "s", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("s", "bucket").orderBy(key, "size").rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(buckets, ["s", "bucket"]).withColumn("start", F.col("base") + F.col("ahead"))
            .drop("bucket", "base", "ahead"))


def without_common_divisor(a: Column, b: Column) -> Column:
    """Whether two positive longs have no common divisor but 1, by Euclid's algorithm."""
    form = "struct<a:long,b:long>"
    start = F.struct(a.alias("a"), b.alias("b")).cast(form)
    # the remainders at least halve in two steps, so 90 are enough for any long below 2^45

    def step(state: Column, _: Column) -> Column:
        rest = F.when(state["b"] > 0, F.struct(state["b"].alias("a"), (state["a"] % F.greatest(state["b"], F.lit(1))).alias("b")))
        return F.coalesce(rest, state).cast(form)

    return F.aggregate(F.sequence(F.lit(1), F.lit(90)), start, step, lambda s: s["a"] == 1)


def slots(sources: DataFrame) -> DataFrame:
    """The blocks that the mix takes: ``(s, place, block, repeat, words, shard)``.

    A source fills as many places as its target needs.  Each place draws its output shard
    evenly at random, which makes the number of places that a shard gets from each source
    multinomial while every source still meets its target.  The places of a source run through
    its own pseudorandom permutation of its blocks, and again for each repeat; the last place
    takes only the words still missing.
    """
    size, length = F.col("source_size"), F.lit(BLOCK_WORDS)
    plan = (sources.where((size > 0) & (F.round("target") > 0))
            .select("s", size, F.round("target").cast("long").alias("wanted"))
            .withColumn("n", F.ceil(size / length))
            .withColumn("short", size - (F.col("n") - 1) * length)
            .withColumn("rest", F.col("wanted") % size)
            .withColumn("places", F.floor(F.col("wanted") / size) * F.col("n") + F.least("n", F.ceil(F.col("rest") / length) + 1)))
    # one row for each source
    tried = F.transform(F.sequence(F.lit(1), F.lit(STEPS)), lambda i: F.pmod(F.xxhash64(F.lit(SEED), "s", i), "n"))
    plan = plan.withColumn("stride", F.coalesce(F.get(F.filter(tried, lambda x: (x > 0) & without_common_divisor(x, F.col("n"))), F.lit(0)), F.lit(1)))
    shards = F.ceil(F.sum("places").over(Window.partitionBy()) / SHARD_BLOCKS)
    parts = plan.withColumn("shards", shards).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("places") - 1) / SPREAD))))
    first = F.col("part") * SPREAD
    places = parts.repartition("s", "part").withColumn(
        "place", F.explode(F.sequence(first, F.least(first + SPREAD, "places") - 1)))
    at, repeat = F.col("place") % F.col("n"), F.floor(F.col("place") / F.col("n"))
    short_at = F.pmod(F.xxhash64(F.lit(SEED), "s", "repeat"), "n")
    step = F.col("stride") * (F.col("at") - F.col("short_at"))
    before = F.col("repeat") * size + F.col("at") * length - F.when(F.col("at") > F.col("short_at"), length - F.col("short")).otherwise(0)
    whole = F.when(F.col("block") == F.col("n") - 1, F.col("short")).otherwise(length)
    return (places.withColumn("at", at).withColumn("repeat", repeat).withColumn("short_at", short_at)
            .withColumn("block", F.pmod(F.col("n") - 1 + step, "n"))
            .withColumn("words", F.least(whole, F.col("wanted") - before))
            .where("words > 0")
            .select("s", "place", "block", "repeat", "words", F.pmod(F.xxhash64(F.lit(SEED + 1), "s", "place"), "shards").alias("shard")))


def mixed_pieces(rows: DataFrame, sources: DataFrame, key: str) -> DataFrame:
    """The index of the mix, written shard by shard: ``(shard, s, block, repeat, key, first, words)``.

    A shard lists the blocks that it drew from each source, and which words of which row make
    up each block; ``first`` counts within the row.
    """
    laid = offsets(rows, key).where("size > 0")
    end = F.col("start") + F.col("size")
    block = F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS)))
    parts = laid.withColumn("block", block)
    taken = parts.join(slots(sources), ["s", "block"])
    base = F.col("block") * BLOCK_WORDS
    begin, stop = F.greatest(F.col("start"), base), F.least(F.col("start") + F.col("size"), base + F.col("words"))
    pieces = taken.select("shard", "s", "block", "repeat", key, (begin - F.col("start")).alias("first"), (stop - begin).alias("words")).where("words > 0")
    return stored(pieces.repartition("shard").sortWithinPartitions("shard", "s", "repeat", "block", "first"), "mixture")


def _sized(docs: DataFrame, source_col: str, size: Column, row: str) -> tuple[DataFrame, DataFrame]:
    """Narrow rows ``(row, s, size)`` of stored documents, and the sources with their targets."""
    narrow = docs.select(F.col(row).alias("row"), F.col(source_col).alias("source"), size.alias("size"))
    narrow = stored(narrow, "sizes")
    sources = stored(targets(narrow.groupBy("source").agg(F.sum("size").alias("source_size"))), "sources")
    keyed = narrow.join(sources.select(F.col("source").alias("of"), "s"), F.col("source").eqNullSafe(F.col("of")))
    return keyed.select("row", "s", "size"), sources


def mixture_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Sources weigh 5, 2 and 1 in turn.  Columns: doc_id, size (words; 0 for a null text),
    source_size, target (its source's words in the mix), taken (repeats counted; at most three
    times the size).  Reruns over the same files agree, whatever the number of executors.
    """
    docs = read_table(spark, data_dir, "documents")
    held = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), place_in_files(docs).alias("row")), "sizes")
    rows, sources = _sized(held, "source", F.col("size"), "row")
    taken = mixed_pieces(rows, sources, "row").groupBy("row").agg(F.sum("words").alias("taken"))
    known = held.withColumnRenamed("source", "of").join(sources, F.col("of").eqNullSafe(F.col("source")))
    return known.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, source_col: str = "source", text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document comes once for each repeat that takes words of it, and not at all if none does.
    Where a repeat takes only some of its blocks, the text is cut to their words and its length
    is counted anew.  Documents without words are in no block and so not in the mix.
    """
    row = unused_name(docs, "row")
    held = numbered(docs, "documents", row)
    rows, sources = _sized(held, source_col, word_count(F.col(text_col)), row)
    pieces = mixed_pieces(rows, sources, "row").groupBy("row", "repeat").agg(
        F.sort_array(F.collect_list(F.struct("first", "words"))).alias("pieces"), F.sum("words").alias("taken"))
    part = pieces.join(rows, "row").select(
        F.col("row").alias(row), F.when(F.col("taken") < F.col("size"), F.col("pieces")).alias(cut := unused_name(docs, "pieces")))
    text = F.col(text_col)
    chosen = F.when(F.col(cut).isNull(), text).otherwise(word_slices(text, F.col(cut)))
    out = held.join(part, row).withColumn(text_col, chosen)
    if length_col in docs.columns:
        kind = docs.schema[length_col].dataType
        out = out.withColumn(length_col, F.when(F.col(cut).isNull(), F.col(length_col)).otherwise(F.length(text_col).cast(kind)))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns])
