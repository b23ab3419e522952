"""Helpers for fitting, saving and loading models."""

from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.sources.folders import Versions, create_scratch_folder

Features = Mapping[str, str]


def feature_columns(features: Features) -> list[Column]:
    """Return one double column per named SQL expression, mapping true to 1 and null to 0."""
    return [
        F.expr(f"coalesce(double({expression}), 0) as {name}")
        for name, expression in features.items()
    ]


def build_assembler(features: Features) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def fit(
    estimator: Estimator, training_df: DataFrame, features: Features, label_col: str
) -> PipelineModel:
    """Fit a supervised ``estimator`` on the feature columns and ``label_col`` of ``training_df``.

    Two low-weight, all-zero examples, labelled 0 and 1, act as a prior. They have a negligible effect on a
    normal fit, and give a neutral model when the training data is empty or contains only one class.
    """
    prior_df = training_df.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id)", "1e-3", *["0D"] * len(features)
    )
    weighted_df = training_df.selectExpr(
        f"double({label_col}) as label", "1D as weight", *features
    ).union(prior_df)
    return Pipeline(
        stages=[build_assembler(features), estimator.setWeightCol("weight")]
    ).fit(weighted_df)


def fit_classifier(
    training_df: DataFrame, features: Features, label_col: str
) -> PipelineModel:
    """Fit a logistic regression, whose probabilities need no separate calibration step.

    The model is saved and reloaded to drop its training summary. The summary references the SparkSession,
    which Spark 4.1 cannot serialize for the scoring tasks once any write in that session has been observed.
    """
    path = f"{create_scratch_folder(training_df.sparkSession, 'classifier')}/model"
    fit(
        LogisticRegression(regParam=0.002, tol=1e-3, maxIter=25),
        training_df,
        features,
        label_col,
    ).save(path)
    return PipelineModel.load(path)


def probability() -> Column:
    """Extract the positive-class probability from a classifier's output."""
    return vector_to_array(F.col("probability"))[1]


def publish_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Publish ``model`` as the latest version at ``path``. Earlier versions are retained for comparison."""
    with Versions(spark, path).publishing("model") as version:
        model.save(f"{version.path}/model")


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    latest_version = Versions(spark, path).latest()
    if latest_version is None:
        raise FileNotFoundError(f"no model has been published at {path}")
    return PipelineModel.load(f"{latest_version.path}/model")
