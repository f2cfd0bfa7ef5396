"""Intermediate tables written to the cluster's shared folder and read back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.runtime import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below ``spark.checkpoint.dir``; survives lost executors."""
    path = work_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str, row_col: str) -> DataFrame:
    """``df`` stored with a number per row, so that rows repeated in full can still be told apart."""
    return stored(df.withColumn(row_col, F.monotonically_increasing_id()), name)


def place_in_files(table: DataFrame) -> Column:
    """The file and row that each row of a table read from Parquet comes from.

    Unlike a number given while reading, this stays the same however the files are split into tasks.
    """
    place = table.metadataColumn("_metadata")
    return F.struct(place["file_path"].alias("file"), place["row_index"].alias("row"))


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
