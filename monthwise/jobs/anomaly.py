"""Anomaly scoring of client-months with an isolation forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.jobs.inputs import clean_credit_panel
from monthwise.ml import isolation as IF
from monthwise.operators.prepare import fill_median
from monthwise.operators.ranking import exact_quantiles
from monthwise.runtime import cut_lineage
from monthwise.spec import CREDIT_PANEL

FEATURES = list(CREDIT_PANEL.measures)
KEY = ["client_nr", "yearmonth"]


def anomaly_scores(spark: SparkSession, data_dir: str, trees: int = 150, sample_size: int = 256,
                   contamination: float = 0.1, seed: int = 42) -> DataFrame:
    """Isolation-forest score of every client-month; the top ``contamination`` share is labelled -1."""
    panel = clean_credit_panel(spark, data_dir).select(*KEY, *FEATURES)
    filled = cut_lineage(fill_median(panel, FEATURES))
    nodes = IF.fit(filled, FEATURES, KEY, trees, sample_size, seed)
    scored = cut_lineage(IF.score(filled, nodes, FEATURES, sample_size).select(*KEY, "score"))
    cut = exact_quantiles(scored, [], "score", [1 - contamination]).select(F.col("value").alias("_cut"))
    joined = scored.withColumn("_o", F.lit(1)).join(F.broadcast(cut.withColumn("_o", F.lit(1))), "_o")
    return joined.select(*KEY, "score", F.when(F.col("score") > F.col("_cut"), -1).otherwise(1).alias("anomaly"))
