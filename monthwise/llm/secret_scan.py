"""Finding and masking secrets in texts: known forms, and strings too random to be words."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.columns import let
from monthwise.llm.storage import unused_name
from monthwise.runtime import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""((?i)password|passwd|secret|token|api_?key(?-i))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
LEAST_VALUE = 8

#: Characters of a candidate string, which is at least as long as a window.
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
#: Bits per character at which a window counts as random, for each class of characters; the first
#: class that holds the whole candidate counts.  Digits alone are numbers, and letters of one case
#: alone are words or paths, never secrets.  Letters of both cases must come close to 4.32 bits, the
#: most that a window can have, as names joined from capitalised words reach 3.9.
CLASSES = ((r"^[0-9+/_=-]+$", 99.0), (r"^[a-z+/_=-]+$|^[A-Z+/_=-]+$", 99.0), (r"^[A-Za-z+/_=-]+$", 4.0),
           (r"^[0-9a-fA-F-]+$", 3.0), (r"^[0-9A-Z_-]+$|^[0-9a-z_-]+$", 3.6), (r".", 3.8))
#: Strings that look random and are no secrets: identifiers, content hashes in markup, placeholders.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^sha(256|384|512)-",
    r"(?i)example|sample|placeholder|0123456789|abcdefgh",
)
MASK = "[secret]"


def spans(text: Column, pattern: str, kind: str, value_group: int = 0, least: int = 0) -> Column:
    """Places of the leftmost non-overlapping matches, as an array of (start, order, end, kind).

    ``start`` and ``end`` count code points, end exclusive.  Matches whose ``value_group`` is
    shorter than ``least`` are dropped after matching.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    hits = F.arrays_zip(
        gaps.alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("hit"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)), F.length).alias("value"))
    form = "struct<at:int,found:array<struct<start:int,order:int,end:int,kind:string>>>"
    start = F.struct(F.lit(0).alias("at"), F.array().alias("found")).cast(form)

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(x["hit"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("order"), end.alias("end"), F.lit(kind).alias("kind"))
        kept = F.when(x["value"] >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), kept.alias("found")).cast(form)

    found = F.aggregate(hits, start, step, lambda s: s["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>"))


def highest_entropy(string: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of the windows of ``WINDOW`` characters.

    The window slides by one character at a time.  Its entropy is log2(w) - sum(c log2 c) / w
    over the counts c of its characters, and a step changes two of them.  The string is turned
    into character numbers once, so the time grows with its length.
    """
    form = "struct<counts:array<int>,total:double,highest:double>"
    start = F.struct(F.array_repeat(F.lit(0), len(SYMBOLS) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("highest")).cast(form)

    def part(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)

    def step(state: Column, x: Column) -> Column:
        new, old = x["new"], x["old"]
        more, less = F.get(state["counts"], new), F.get(state["counts"], old)
        counts = F.transform(state["counts"], lambda c, j: c + (j == new).cast("int") - ((j == old) & (old > 0)).cast("int"))
        total = state["total"] + F.when(new == old, 0.0).otherwise(
            part(more + 1) - part(more) + F.when(old > 0, part(less - 1) - part(less)).otherwise(0.0))
        bits = F.when(old >= 0, F.log2(F.lit(float(WINDOW))) - total / WINDOW).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(state["highest"], bits).alias("highest")).cast(form)

    def highest(numbers: Column) -> Column:
        # nothing leaves before the first window is full: -1 while it fills, 0 when it is full
        leaving = F.concat(F.array_repeat(F.lit(-1), WINDOW - 1), F.array(F.lit(0)), numbers)
        moves = F.arrays_zip(numbers.alias("new"), F.slice(leaving, F.lit(1), F.size(numbers)).alias("old"))
        return F.aggregate(moves, start, step, lambda s: s["highest"])

    return let(F.transform(F.split(string, ""), lambda c: F.instr(F.lit(SYMBOLS), c)), highest)


def random_spans(text: Column, known: Column) -> Column:
    """Candidate strings with a random window, except allowed ones and those that touch a ``known`` span."""

    def suspect(x: Column) -> Column:
        span, string = x["span"], x["string"]
        limit = reduce(lambda rest, c: F.when(string.rlike(c[0]), c[1]).otherwise(rest), reversed(CLASSES), F.lit(99.0))
        allowed = reduce(lambda a, b: a | b, [string.rlike(p) for p in ALLOWED])
        touches = F.exists(known, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
        # classes whose strings are never secrets need no entropy
        return (limit < 99) & ~touches & ~allowed & (highest_entropy(string) >= limit)

    found = F.arrays_zip(spans(text, CANDIDATE, "random").alias("span"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("string"))
    return F.transform(F.filter(found, suspect), lambda x: x["span"])


def scan(docs: DataFrame, text_col: str, base_col: str, all_col: str) -> DataFrame:
    """``docs`` with two arrays of (start, order, end, kind): spans of known forms, and all spans.

    Both are sorted by start, then kind.  A null text has no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.array_sort(F.concat(spans(text, ASSIGN, "assign", 2, LEAST_VALUE), spans(text, ACCESS, "access"), spans(text, HEX, "hex")))
    found = docs.withColumn(base_col, base)
    return found.withColumn(all_col, F.array_sort(F.concat(F.col(base_col), random_spans(text, F.col(base_col)))))


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, found: Column) -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by ``MASK``."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at")).cast("struct<done:string,at:int>")

    def step(state: Column, span: Column) -> Column:
        fresh = F.concat(state["done"], text.substr(state["at"] + 1, span["start"] - state["at"]), F.lit(MASK))
        done = F.when((span["start"] >= state["at"]), fresh).otherwise(state["done"])
        return F.struct(done.alias("done"), F.greatest(state["at"], span["end"]).alias("at")).cast("struct<done:string,at:int>")

    whole = F.aggregate(found, start, step, lambda s: F.concat(s["done"], text.substr(s["at"] + 1, F.length(text))))
    return F.when(F.size(found) > 0, whole).otherwise(text)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document.

    Columns: doc_id; n_assign, n_access, n_hex (spans of each known form); base_sha256 (digest of
    the listed known spans); spans (all spans, listed).  A null text counts as empty.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan(docs, "text", "base", "every")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("every")).alias("spans"))


def masked_documents(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with all secrets masked; texts without any, and null texts, stay as they are."""
    base, every = unused_name(docs, "known"), unused_name(docs, "every")
    found = scan(docs, text_col, base, every)
    changed = F.size(every) > 0
    out = found.withColumn(text_col, masked(F.col(text_col), F.col(every)))
    if length_col in docs.columns:
        kind = docs.schema[length_col].dataType
        out = out.withColumn(length_col, F.when(changed, F.length(text_col).cast(kind)).otherwise(F.col(length_col)))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns])
