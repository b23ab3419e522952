"""Entry points that train a model on the Parquet feeds in ``data_dir``, save it and return its predictions.

Models are saved to ``<target>/models/<name>`` and can be reloaded with ``load_model`` for use with their
module's ``predict`` function. If no target is given, they are saved to a scratch directory.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.learning import cheats, churn, early_value, recommendations, segments
from playledger.learning.models import publish_model
from playledger.plans.studio import Studio
from playledger.plans.warehouse import open_studio
from playledger.sources.folders import materialize, create_scratch_folder


def _stored(
    spark: SparkSession, model: PipelineModel, target: str | None, model_name: str
) -> PipelineModel:
    publish_model(
        spark,
        model,
        f"{target or create_scratch_folder(spark, 'warehouse')}/models/{model_name}",
    )
    return model


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Predict the churn probability of players who were active one churn period before the analysis date."""
    studio = open_studio(spark, data_dir, warehouse)
    settings = studio.settings
    cutoff = settings.days_back(settings.churn_days)
    cutoffs = [cutoff, *churn.training_cutoffs(cutoff, settings)]
    examples_df = churn.examples(
        studio.enriched_sessions,
        studio.players,
        studio.transaction_facts,
        cutoffs,
        settings,
    )
    examples_df = materialize(examples_df, "churn")
    return churn.predict(
        _stored(spark, churn.train(examples_df, cutoff, settings), target, "churn"),
        examples_df,
        cutoff,
    )


def early_value_prediction(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = date(2026, 4, 1),
    warehouse: str | None = None,
) -> DataFrame:
    """Return predicted and actual revenue for days 7 to 59, for accounts registered on or after ``cutoff``.

    The model is trained on earlier accounts. Accounts too recent to have a complete label are excluded.
    """
    studio = open_studio(spark, data_dir, warehouse)
    registered_on = F.col("registered_on")
    is_mature = registered_on.between(
        studio.settings.window_start,
        studio.settings.days_back(early_value.LAST_PREDICTED_DAY),
    )
    examples_df = early_value.examples(
        studio.players, studio.enriched_sessions, studio.transaction_facts
    )
    examples_df = materialize(examples_df.filter(is_mature), "early-value")
    model = _stored(
        spark,
        early_value.train(examples_df.filter(registered_on < cutoff)),
        target,
        "early_value",
    )
    return early_value.predict(model, examples_df.filter(registered_on >= cutoff))


def cheat_detection(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = date(2026, 6, 1),
) -> DataFrame:
    """Predict the cheat probability of each submission on or after ``cutoff``, training on earlier labels."""
    examples_df = materialize(
        cheats.examples(Studio.from_parquet(spark, data_dir).scores, cutoff), "cheats"
    )
    model = _stored(spark, cheats.train(examples_df), target, "cheats")
    return cheats.predict(model, examples_df.filter(F.col("submitted_at") >= cutoff))


def player_clusters(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Assign each player with at least one session to one of five behavioural segments."""
    examples_df = materialize(
        segments.examples(open_studio(spark, data_dir, warehouse).player_dimension),
        "segments",
    )
    if not segments.has_distinct_feature_rows(examples_df):
        return examples_df.selectExpr("player_id", "0L as cluster_id")
    return segments.predict(
        _stored(spark, segments.train(examples_df), target, "segments"), examples_df
    )


def title_recommendations(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = date(2026, 6, 1),
    warehouse: str | None = None,
) -> DataFrame:
    """Recommend three unplayed titles per player, based on play history before ``cutoff``."""
    studio = open_studio(spark, data_dir, warehouse)
    adoptions_df = materialize(
        recommendations.adoptions(studio.enriched_sessions, studio.titles, cutoff),
        "adoptions",
    )
    if adoptions_df.isEmpty():
        return adoptions_df.selectExpr(
            "player_id", "1L as recommendation_rank", "title_id"
        )
    return recommendations.predict(
        _stored(
            spark,
            recommendations.train(adoptions_df, cutoff),
            target,
            "recommendations",
        ),
        adoptions_df,
    )
