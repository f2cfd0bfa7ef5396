import pyarrow.parquet as pq
from pyspark.sql import functions as F

from monthwise.runtime import stored


def test_stored_rows_are_written_without_dictionaries(spark):
    rows = stored(spark.range(1_000).select("id", (F.col("id") / 7).alias("x"), F.lit(1.5).alias("same")), "plain_rows")
    assert rows.count() == 1_000 and rows.where(F.col("x") == F.col("id") / 7).count() == 1_000
    for path in rows.inputFiles():
        group = pq.ParquetFile(path.removeprefix("file://")).metadata.row_group(0)
        assert not any(group.column(i).has_dictionary_page for i in range(group.num_columns))
