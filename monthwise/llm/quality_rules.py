"""Rule-based quality filter: text measures, and a cascade that asks the rule with most rejections per cost first."""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm.columns import let
from monthwise.llm.storage import stored, unused_name
from monthwise.runtime import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: Words in a window that counts as repeated when it is found again.
WINDOW = 3
#: Documents with fewer words, or with more than so many percent of them repeated, fail at once.
FEWEST_WORDS = 50
MOST_REPEATED = 50

#: Documents on which costs and rejections of the rules are estimated.  They only decide the order
#: in which rules are asked, never a verdict.  Longer texts are left out, as the driver hands them on.
SAMPLE_SHARE = 0.05
SAMPLE_ROWS = 1_000
SAMPLE_CHARS = 20_000


class Rule(NamedTuple):
    """A reason to reject a document; a null does not reject."""

    name: str
    rejects: Column


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a window of three that is found twice or more, its first place included.

    Windows are compared by a 64-bit hash.  Equal ones are neighbours once sorted; going through
    their places in order, each adds the words that the next does not cover.
    """

    def places(windows: Column) -> Column:
        def alike(x: Column, j: Column) -> Column:
            return (x["hash"] == F.get(windows, j - 1)["hash"]) | (x["hash"] == F.get(windows, j + 1)["hash"])

        return F.sort_array(F.transform(F.filter(windows, alike), lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        own = F.transform(starts, lambda x, i: F.least(F.lit(WINDOW), F.get(starts, i + 1) - x))
        return F.aggregate(own, F.lit(0), lambda total, x: total + x)

    def count(hashes: Column) -> Column:
        marked = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(let(marked, places), covered)).otherwise(0)

    def windows(one: Column) -> Column:
        first = F.slice(one, F.lit(1), F.size(one) - (WINDOW - 1))
        return F.transform(first, lambda x, i: F.xxhash64(x, *[F.get(one, i + k) for k in range(1, WINDOW)]))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) >= WINDOW, let(let(hashed, windows), count)).otherwise(0)


def measures(text: Column) -> Column:
    """What the rules look at, as one struct of longs; a null text counts as empty.

    n_words; word_chars (code points in words); n_symbols; n_lines (with a word); n_dup_lines
    (equal to an earlier line); n_repeat_words (as in ``repeated_words``).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).alias("n"), F.length(F.array_join(words, "")).alias("chars"), repeated_words(words).alias("repeated"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("again"))

    def named(words: Column, lines: Column) -> Column:
        parts = {"n_words": words["n"], "word_chars": words["chars"], "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
                 "n_lines": lines["n"], "n_dup_lines": lines["again"], "n_repeat_words": words["repeated"]}
        return F.struct(*[part.cast("long").alias(name) for name, part in parts.items()])

    words = F.array_remove(F.split(text, SPACE), "")
    return let(let(words, of_words), lambda w: let(let(lines, of_lines), lambda x: named(w, x)))


def base_failed(found: Column) -> Column:
    """Whether the ``measures`` alone rule a document out: too short, or mostly repeated windows."""
    return (found["n_words"] < FEWEST_WORDS) | (100 * found["n_repeat_words"] > MOST_REPEATED * found["n_words"])


def usual_rules(text: Column, found: Column) -> tuple[Rule, ...]:
    """Rules for prose in any language with letters and sentences; ``found`` holds the ``measures`` of ``text``."""
    words = found["n_words"]

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return (
        Rule("symbols", found["n_symbols"] > 0.1 * words),
        Rule("duplicate lines", found["n_dup_lines"] > 0.4 * found["n_lines"]),
        Rule("word length", (found["word_chars"] < 3 * words) | (found["word_chars"] > 10 * words)),
        Rule("no sentence", ~text.rlike("[.!?\u2026\u3002]")),
        Rule("capitals", count(r"\p{Lu}{2,}+") > 0.5 * words),
        Rule("words without letters", count(r"(?:^|[\x20\x09-\x0D])[^\p{L}\x20\x09-\x0D]++(?![^\x20\x09-\x0D])") > 0.3 * words),
        Rule("cut-off lines", text.rlike(r"\.\.\.|\u2026") & (count(r"(?m)(\.\.\.|\u2026)\x20*$") > 0.3 * found["n_lines"])),
        Rule("list items", count(r"(?m)^\x20*[-*\u2022]") > 0.9 * found["n_lines"]),
    )


def by_worth(sample: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """``rules`` in the order in which a cascade should ask them, from a stored ``sample`` of documents.

    Every rule is timed on the sample, and one pass counts the documents for each combination of
    rejecting rules.  Next comes the rule that rejects most per second among the documents that
    the rules before it let through.
    """

    def seconds(rejects: Column) -> float:
        # the first run of two also compiles the expression
        times = [time.perf_counter()]
        for _ in range(2):
            sample.agg(F.count_if(rejects)).collect()
            times.append(time.perf_counter())
        return min(times[1] - times[0], times[2] - times[1])

    flags = F.array(*[F.coalesce(rule.rejects, F.lit(False)) for rule in rules]).alias("flags")
    groups = [(row["flags"], row["count"]) for row in sample.groupBy(flags).count().collect()]
    idle = seconds(F.lit(False))
    cost = [max(seconds(rule.rejects) - idle, 0.001) for rule in rules]
    left, order = list(range(len(rules))), []
    while left:
        rejected = {i: sum(n for flags, n in groups if flags[i]) for i in left}
        # rules that reject nothing more come last, cheapest first
        chosen = max(left, key=lambda i: (rejected[i] / cost[i], -cost[i]))
        groups = [(flags, n) for flags, n in groups if not flags[chosen]]
        left.remove(chosen)
        order.append(rules[chosen])
    return order


def first_rejection(rules: Sequence[Rule]) -> Column:
    """The name of the first rule that rejects, null if none does; later rules are not worked out then."""
    return reduce(lambda rest, rule: F.when(rule.rejects, F.lit(rule.name)).otherwise(rest), reversed(rules), F.lit(None).cast("string"))


def judged(docs: DataFrame, text_col: str = "text", measures_col: str = "measures", failed_col: str = "base_failed",
           rule_col: str = "rejected_by") -> DataFrame:
    """``docs`` with their measures, whether these alone rule them out, and the rule that rejects them otherwise.

    Whether a document is rejected does not depend on the order of the rules; which of several
    rejecting rules is named does.  Null and empty texts have no words and so fail at once.  The
    sample comes from the first files read, so that the texts are not all read twice.
    """
    text, found = F.coalesce(F.col(text_col), F.lit("")), F.col(measures_col)
    measured = docs.withColumn(measures_col, measures(F.col(text_col)))
    rules = usual_rules(text, found)
    drawn = docs.select(F.col(text_col).cast("string")).where(F.length(text_col) <= SAMPLE_CHARS).sample(SAMPLE_SHARE, seed=1).head(SAMPLE_ROWS)
    sample = docs.sparkSession.createDataFrame(drawn, f"`{text_col}` string").withColumn(measures_col, measures(F.col(text_col)))
    order = by_worth(stored(sample.where(~base_failed(found)), "rules"), rules)
    return measured.withColumn(failed_col, base_failed(found)).withColumn(rule_col, F.when(~F.col(failed_col), first_rejection(order)))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the rules keep it.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept.
    """
    found = judged(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    columns = [f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return found.select("doc_id", *columns, "base_failed", (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept"))


def kept_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with the columns of ``docs``."""
    names = [unused_name(docs, name) for name in ("measures", "base_failed", "rejected_by")]
    found = judged(docs, text_col, *names)
    return found.where(~F.col(names[1]) & F.col(names[2]).isNull()).select(*[F.col(f"`{c}`") for c in docs.columns])
