"""Language of a text by the rank order of its most frequent n-grams."""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.llm.held_out import held_out
from monthwise.runtime import read_table

#: Documents of each language that its profile is learned from, about; those with the smallest hash of their id.
SAMPLE = 2_000
#: N-grams in a profile, most frequent first.
PROFILE = 400
SPACE = 32
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngrams(text: str | None) -> np.ndarray:
    """All 1-, 2- and 3-grams of a text's letters, without case; word ends count as a space.

    An n-gram is a number of 21 bits for each character.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.int64)
    codes = np.concatenate([[SPACE], np.where(letter, codes, SPACE), [SPACE]])
    codes = codes[np.concatenate([[True], (codes[1:] != SPACE) | (codes[:-1] != SPACE)])]
    two = codes[:-1] << 21 | codes[1:]
    three = (two[:-1] << 21 | codes[2:])[codes[1:-1] != SPACE]
    return np.concatenate([codes[codes != SPACE], two, three])


def most_frequent(grams: np.ndarray, n: int = PROFILE) -> np.ndarray:
    """The ``n`` most frequent n-grams, ties to the smaller number."""
    keys, counts = np.unique(grams, return_counts=True)
    return keys[np.argsort(-counts, kind="stable")[:n]]


class Profiles:
    """The ranked n-grams of each language, laid out as one table of ranks."""

    def __init__(self, ranked: dict[str, np.ndarray]):
        self.names = sorted(ranked)
        self.keys = np.unique(np.concatenate([np.empty(0, np.int64), *ranked.values()]))
        # the last column stands for n-grams in no profile
        self.ranks = np.full((len(self.names), len(self.keys) + 1), -1)
        for i, name in enumerate(self.names):
            self.ranks[i, np.searchsorted(self.keys, ranked[name])] = np.arange(len(ranked[name]))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language whose ranks are the least out of place, and how well they match (0 to 1).

        An n-gram that a profile lacks is out of place by the length of a profile.  Ties go to
        the first name.  A text without letters has no language, nor has any without profiles.
        """
        grams = ngrams(text)
        if not len(grams) or not self.names:
            return UNKNOWN, 0.0
        own = most_frequent(grams)
        at = np.searchsorted(self.keys, own)
        at[self.keys[np.minimum(at, len(self.keys) - 1)] != own] = len(self.keys)
        ranks = self.ranks[:, at]
        away = np.where(ranks < 0, PROFILE, np.abs(ranks - np.arange(len(own)))).sum(1)
        i = int(np.argmin(away))
        return self.names[i], 1 - float(away[i]) / (PROFILE * len(own))


def learn(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> Profiles:
    """Profiles of all languages, from documents with a known language that are not held out."""
    named = docs.where(F.col(lang_col).isNotNull() & ~held_out(id_col)).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    # one row per language; hashes are even, so a share of their range is a share of the documents
    share = named.groupBy("lang").agg((SAMPLE / F.count("*")).alias("share"))
    drawn = F.pmod(F.xxhash64("id"), F.lit(2**30)) < F.col("share") * 2**30
    texts = named.join(F.broadcast(share), "lang").where(drawn)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                # only one text's n-grams are held with their repeats
                each = [np.unique(ngrams(t), return_counts=True) for t in rows["text"]]
                found = pd.DataFrame({"gram": np.concatenate([k for k, _ in each]), "n": np.concatenate([n for _, n in each])})
                yield found.groupby("gram", as_index=False)["n"].sum().assign(lang=lang)[["lang", "gram", "n"]]

    counts = texts.select("lang", "text").mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= PROFILE).toPandas()
    return Profiles({lang: rows.sort_values("rank")["gram"].to_numpy() for lang, rows in top.groupby("lang")})


def language(profiles: Profiles, text: Column) -> Column:
    """Column of (lang, score) over whole texts."""

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.nearest(t) for t in texts], columns=["lang", "score"])

    return nearest(text)


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, judged by its text alone.

    Columns: doc_id, held_out (never learned from), lang_pred (``und`` if the text is null or has
    no letter), score (0 to 1).
    """
    docs = read_table(spark, data_dir, "documents")
    profiles = learn(docs, "doc_id", "text", "lang")
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), language(profiles, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
