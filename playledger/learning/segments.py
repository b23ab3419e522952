"""Behavioural segmentation of players by engagement, spend and recency."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.learning.models import build_assembler, feature_columns

NUM_SEGMENTS = 5

_MEASURES = (
    "lifetime_sessions",
    "lifetime_play_minutes",
    "distinct_titles_played",
    "live_service_net_usd",
    "days_since_last_session",
)

# Log-transform the measures so that a few outlier accounts do not form their own clusters.
FEATURES = {measure: f"ln(1 + greatest({measure}, 0))" for measure in _MEASURES}


def examples(player_dimension: DataFrame) -> DataFrame:
    """Build features for every player with at least one session."""
    return player_dimension.filter("lifetime_sessions > 0").select(
        "player_id", *feature_columns(FEATURES)
    )


def has_distinct_feature_rows(examples_df: DataFrame) -> bool:
    """Check that there are at least two distinct feature vectors, as k-means requires."""
    return any(
        examples_df.select(*(F.min(name) < F.max(name) for name in FEATURES)).first()
    )


def train(examples_df: DataFrame) -> PipelineModel:
    """Fit a pipeline that standardizes the features and clusters them with k-means."""
    scaler = StandardScaler(inputCol="features", outputCol="point", withMean=True)
    # Spark's k-means fails if k exceeds the number of distinct points.
    num_clusters = examples_df.select(*FEATURES).distinct().limit(NUM_SEGMENTS).count()
    kmeans = KMeans(featuresCol="point", k=num_clusters, tol=0.005, maxIter=100, seed=0)
    return Pipeline(stages=[build_assembler(FEATURES), scaler, kmeans]).fit(examples_df)


def predict(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    return model.transform(examples_df).selectExpr(
        "player_id", "bigint(prediction) as cluster_id"
    )
