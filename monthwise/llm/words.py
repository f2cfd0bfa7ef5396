"""Words as runs of characters other than ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.llm.columns import let

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_slices(text: Column, places: Column) -> Column:
    """The words at ``places``, structs of first (from 0) and words, with the white space before each word.

    The text is cut into words once for all places.
    """
    parts = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))

    def cut(parts: Column) -> Column:
        taken = F.transform(places, lambda p: F.array_join(F.slice(parts, (p["first"] + 1).cast("int"), p["words"].cast("int")), ""))
        return F.array_join(taken, "")

    return let(parts, cut)
