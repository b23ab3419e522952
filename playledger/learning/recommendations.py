"""Next-title recommendations based on a player's play history.

Each adoption (a player's first session in a title) is a training example, with their previously played
titles as features. Naive Bayes learns each title's popularity and which titles tend to precede it. Example
weights decay with age, so a trending release outranks an old hit that no longer attracts new players.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HALF_LIFE_DAYS = 30
# Lower bound on the decayed example weight, so that every played title can still be recommended.
MIN_WEIGHT = 1e-6


def adoptions(sessions: DataFrame, titles: DataFrame, cutoff: date) -> DataFrame:
    """Return the first session time per player and catalogued title, using sessions before ``cutoff``."""
    return (
        sessions.filter(F.col("session_date") < cutoff)
        .join(titles, "title_id", "left_semi")
        .groupBy("player_id", "title_id")
        .agg(F.min("session_start_at").alias("adopted_at"))
    )


def train(adoptions_df: DataFrame, cutoff: date) -> PipelineModel:
    """Fit the model in one pass. The model size and per-player title lists are bounded by the catalogue size."""
    vocabulary = sorted(
        title_id for (title_id,) in adoptions_df.select("title_id").distinct().collect()
    )
    encoder = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="titles", outputCol="features"
    )
    player_window = Window.partitionBy("player_id").orderBy("adopted_at", "title_id")
    history_window = player_window.rowsBetween(Window.unboundedPreceding, -1)
    half_lives = F.datediff(F.lit(cutoff), "adopted_at") / HALF_LIFE_DAYS
    training_df = adoptions_df.select(
        F.collect_list("title_id").over(history_window).alias("titles"),
        (F.array_position(F.lit(vocabulary), F.col("title_id")) - 1).alias("label"),
        F.greatest(F.pow(0.5, half_lives), F.lit(MIN_WEIGHT)).alias("weight"),
    )
    return PipelineModel(
        [
            encoder,
            NaiveBayes(weightCol="weight", smoothing=0.3).fit(
                encoder.transform(training_df)
            ),
        ]
    )


def predict(model: PipelineModel, adoptions_df: DataFrame, top_k: int = 3) -> DataFrame:
    """Return the ``top_k`` highest-scoring unplayed titles for each player in ``adoptions_df``."""
    player_titles = adoptions_df.groupBy("player_id").agg(
        F.collect_set("title_id").alias("titles")
    )
    vocabulary = F.lit(model.stages[0].vocabulary)
    scores = vector_to_array(F.col("rawPrediction"))
    scored_titles = F.zip_with(
        scores,
        vocabulary,
        lambda score, title: F.struct((-score).alias("cost"), title.alias("title_id")),
    )
    unplayed_titles = F.array_except(F.sort_array(scored_titles)["title_id"], "titles")
    return (
        model.transform(player_titles)
        .select(
            "player_id",
            F.posexplode(F.slice(unplayed_titles, 1, top_k)).alias(
                "position", "title_id"
            ),
        )
        .selectExpr(
            "player_id", "bigint(position + 1) as recommendation_rank", "title_id"
        )
    )
