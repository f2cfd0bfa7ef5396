"""Preparing model input from the panel and fitting the classifier families on it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.ml import boosting as B
from monthwise.operators.prepare import ExactMedianImputer
from monthwise.operators.sampling import balanced_weights


@dataclass
class ModelInput:
    """Train and test rows with a ``features`` vector, ``label`` (double) and a balanced ``weight``."""

    train: DataFrame
    test: DataFrame
    preprocessing: PipelineModel


def prepare_input(train: DataFrame, test: DataFrame, features: Sequence[str], label: str,
                  keys: Sequence[str]) -> ModelInput:
    """Median-impute (medians from training rows) and assemble features; add balanced weights to train."""
    feats = list(features)
    imputed = [f"{c}__imp" for c in feats]
    prep = Pipeline(stages=[
        ExactMedianImputer(inputCols=feats, outputCols=imputed),
        VectorAssembler(inputCols=imputed, outputCol="features", handleInvalid="keep"),
    ]).fit(train)

    def shape(df: DataFrame) -> DataFrame:
        return prep.transform(df.where(F.col(label).isNotNull())).select(
            *keys, "features", F.col(label).cast("double").alias("label"))

    tr = spread(balanced_weights(shape(train), "label", "weight"), keys).persist()
    return ModelInput(tr, spread(shape(test), keys).persist(), prep)


#: Most partitions of model input with so many rows each, on average.  Those of a small table hold few, so that
#: several cores share it.  Beyond that they hold more, because a forest adds up the statistics of all its nodes
#: for each partition.
PARTITIONS = ((24, 5_000), (200, 50_000))
#: Rows in a partition of any larger table.
MOST_ROWS = 500_000


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` dealt by ``keys`` into partitions whose number and order depend on the rows alone.

    Forests draw their samples partition by partition, so the same rows give the same model on
    any machine.  Rows go through one shuffle, which every later pass over them repays.
    """
    rows = df.count()
    n = max(1, -(-rows // MOST_ROWS), *[min(most, -(-rows // each)) for most, each in PARTITIONS])
    return df.repartition(n, *keys).sortWithinPartitions(*keys)


def fit_held(pipeline: Pipeline, rows: DataFrame, keys: Sequence[str]) -> PipelineModel:
    """``pipeline`` fitted on ``rows``, which are prepared once for all of its passes and dealt like other model input."""
    held = spread(rows, keys).persist()
    model = pipeline.fit(held)
    held.unpersist()
    return model


def class_one_probability(scored: DataFrame, probability: str = "probability") -> DataFrame:
    return scored.withColumn("probability_1", vector_to_array(F.col(probability))[1])


def fit_decision_tree(inp: ModelInput, max_depth: int = 12, min_instances: int = 10, seed: int = 42):
    dt = DecisionTreeClassifier(maxDepth=max_depth, minInstancesPerNode=min_instances, weightCol="weight", seed=seed)
    return dt.fit(inp.train)


def fit_random_forest(inp: ModelInput, trees: int = 300, max_depth: int = 8, min_instances: int = 1, seed: int = 42):
    rf = RandomForestClassifier(numTrees=trees, maxDepth=max_depth, bootstrap=True, featureSubsetStrategy="sqrt",
                                minInstancesPerNode=min_instances,
                                weightCol="weight", seed=seed, maxMemoryInMB=1024)
    return rf.fit(inp.train)


def fit_gradient_boosting(inp: ModelInput, rounds: int = 100, step: float = 0.1, depth: int = 5,
                          positive_weight: float | None = 30.0, seed: int = 42, watched: str | None = None,
                          least_gain: float = 0.01):
    """Boosted trees with positives weighted ``positive_weight`` to 1, or as balanced as the input if none is given.

    With ``watched``, the name of an entity column, a fifth of the entities is kept out of the trees.
    Boosting stops once a round no longer lowers their loss by the share ``least_gain``; the model has as
    many trees as there were useful rounds, ``rounds`` at most.
    """
    train = inp.train
    if positive_weight is not None:
        train = train.withColumn("weight", F.when(F.col("label") == 1, positive_weight).otherwise(1.0))
    gbt = GBTClassifier(maxIter=rounds, stepSize=step, maxDepth=depth, weightCol="weight", seed=seed, validationTol=least_gain)
    if watched is not None:
        train = train.withColumn("_watched", F.pmod(F.xxhash64(F.lit(seed), watched), F.lit(5)) == 0)
        gbt = gbt.setValidationIndicatorCol("_watched")
    return gbt.fit(train)


def fit_adaboost(inp: ModelInput, rounds: int = 25, depth: int = 2, rate: float = 0.1, real: bool = False) -> B.AdaBoostModel:
    return B.fit_adaboost(inp.train, rounds=rounds, depth=depth, rate=rate, weight="weight", real=real)


def fit_easy_ensemble(inp: ModelInput, keys: Sequence[str], members: int = 10, rounds: int = 10) -> B.MeanEnsemble:
    return B.fit_easy_ensemble(inp.train, list(keys), members=members, rounds=rounds)


def fit_balanced_forest(inp: ModelInput, keys: Sequence[str], members: int = 10, trees: int = 10) -> B.MeanEnsemble:
    return B.fit_balanced_forest(inp.train, list(keys), members=members, trees_per_member=trees)


def score(model, df: DataFrame) -> DataFrame:
    """``probability_1`` for Spark ML models and for the ensembles of :mod:`monthwise.ml.boosting`."""
    if isinstance(model, (B.AdaBoostModel, B.MeanEnsemble)):
        return model.transform(df)
    return class_one_probability(model.transform(df))


def fit_sigmoid(scored: DataFrame, score_col: str = "score", label: str = "label"):
    """Platt scaling ``p = 1 / (1 + exp(a s + b))`` by maximum likelihood (unregularised logistic regression)."""
    vec = VectorAssembler(inputCols=[score_col], outputCol="_s").transform(scored)
    lr = LogisticRegression(featuresCol="_s", labelCol=label, regParam=0.0, elasticNetParam=0.0,
                            standardization=False, maxIter=200, tol=1e-10)
    model = lr.fit(vec.withColumn(label, F.col(label).cast("double")))
    return -float(model.coefficients[0]), -float(model.intercept)
