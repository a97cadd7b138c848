"""Boosted-tree fraud classifier: assemble, train, score, inspect.

Training uses ``pyspark.ml.classification.GBTClassifier`` (logistic loss)
with a per-row weight for the positive class. The feature vector is built
by a ``VectorAssembler`` inside a ``PipelineModel``, so saving and loading
the model keeps the feature order with it.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from claimguard.operators.sampling import with_class_weight


@dataclass(frozen=True)
class TreeParams:
    """Boosting settings; defaults are the final tuned configuration.

    ``partitions`` is the number of tasks in each step of a fit. The sampled rows
    follow from it, so keep it to get the same model again; some 100,000
    providers in each make good use of a cluster."""

    rounds: int = 100
    max_depth: int = 4
    learning_rate: float = 0.1
    row_sample: float = 0.6
    feature_sample: float = 0.8
    pos_weight: float | None = 8.5
    max_bins: int = 32
    seed: int = 42
    partitions: int = 4

    def as_dict(self) -> dict:
        return asdict(self)


# The tuned default, and the packaged job's unweighted depth-6 trees.
FINAL = TreeParams()
PACKAGED = TreeParams(rounds=100, max_depth=6, learning_rate=0.1, row_sample=1.0, feature_sample=1.0, pos_weight=None)


def _subset_strategy(fraction: float) -> str:
    return "all" if fraction >= 1.0 else repr(float(fraction))


def classifier(params: TreeParams, label: str = "label", weight: str | None = "weight",
               features: str = "features") -> GBTClassifier:
    """The GBT estimator for a parameter set."""
    gbt = GBTClassifier(
        labelCol=label, featuresCol=features, maxIter=params.rounds, maxDepth=params.max_depth,
        stepSize=params.learning_rate, subsamplingRate=params.row_sample,
        featureSubsetStrategy=_subset_strategy(params.feature_sample), maxBins=params.max_bins,
        seed=params.seed, lossType="logistic",
    )
    if weight is not None:
        gbt.setWeightCol(weight)
    return gbt


def training_frame(df: DataFrame, label: str, params: TreeParams) -> DataFrame:
    """Adds the double ``label`` and the class ``weight`` used for fitting."""
    out = df.withColumn("label", F.col(label).cast("double"))
    return with_class_weight(out, params.pos_weight if params.pos_weight is not None else 1.0, label)


def assemble_features(cols: list[str]) -> VectorAssembler:
    """Feature vector from the model columns; key and label stay on the row."""
    return VectorAssembler(inputCols=list(cols), outputCol="features", handleInvalid="error")


def in_fixed_order(df: DataFrame, key: str = "Provider", partitions: int = FINAL.partitions) -> DataFrame:
    """The same rows at the same places, however ``df`` is laid out, because row
    sampling depends on the place of each row."""
    return df.repartition(partitions, key).sortWithinPartitions(key)


def fit_classifier(ordered: DataFrame, feature_cols: list[str], params: TreeParams = FINAL,
                   label: str = "PotentialFraud") -> PipelineModel:
    """Fits assembler and boosted trees on rows from ``in_fixed_order``."""
    return Pipeline(stages=[assemble_features(feature_cols), classifier(params)]).fit(training_frame(ordered, label, params))


def train_classifier(df: DataFrame, feature_cols: list[str], params: TreeParams = FINAL,
                     label: str = "PotentialFraud", key: str = "Provider") -> PipelineModel:
    """Fits assembler and boosted trees on ``df`` (already the training rows)."""
    data = in_fixed_order(df, key, params.partitions).cache()
    try:
        return fit_classifier(data, feature_cols, params, label)
    finally:
        data.unpersist()


def gbt_stage(model: PipelineModel) -> GBTClassificationModel:
    return next(s for s in model.stages if isinstance(s, GBTClassificationModel))


def predict_probability(model: PipelineModel, df: DataFrame, out: str = "Fraud_Probability") -> DataFrame:
    """Adds the fraud probability and its percentage; the input columns stay."""
    scored = model.transform(df)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(*df.columns, prob.alias(out)).withColumn(f"{out}_Percent", F.col(out) * 100)
