"""Cheat detection for leaderboard submissions, trained on historical cheating flags."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.learning.models import feature_columns, fit_classifier, probability
from playledger.operators.joins import join_lookup
from playledger.operators.sizing import materialize_if_large

# `excess` is the log score minus the leaderboard's median log score.
FEATURES = {
    "unverified": "not is_verified",
    "verification_unknown": "is_verified is null",
    **{
        f"excess_band_{band}": f"least(greatest(excess - {band / 2}, 0), 0.5)"
        for band in (1, 2, 3, 4)
    },
    "sent_by_several_accounts": "is_shared",
    "odds_of_other_flags": "ln((other_flagged + 0.1) / (other_clean + 2))",
    "has_other_flags": "other_flagged > 0",
    "player_outlier_share": "outliers / (submissions + 1)",
    "player_unverified_share": "unverified / (submissions + 1)",
}


def examples(scores: DataFrame, cutoff: date) -> DataFrame:
    """Build features for every submission, using only labels from before ``cutoff``.

    Each submission's own label is excluded from its player's aggregates (leave-one-out) to prevent
    target leakage.
    """
    submissions = scores.withColumns(
        {
            "size": F.log(F.greatest(F.col("score_value").cast("double"), F.lit(1.0))),
            "entry": F.struct("leaderboard_id", "score_value", "submitted_at"),
            "verdict": F.when(
                F.col("submitted_at") < cutoff, F.col("flagged_for_cheating")
            ),
        }
    )
    medians = submissions.groupBy("leaderboard_id").agg(
        F.percentile_approx("size", 0.5, 200).alias("median")
    )
    entries = submissions.groupBy("entry").agg(
        F.expr("min(player_id) < max(player_id) as is_shared")
    )
    shared_entries = materialize_if_large(entries.filter("is_shared"), "shared-entries")
    submissions = join_lookup(
        submissions,
        materialize_if_large(medians, "medians"),
        "leaderboard_id",
        "left",
        "score_id",
    )
    submissions = submissions.withColumn("excess", F.expr("size - median"))
    player_stats = submissions.groupBy("player_id").agg(
        F.count("*").alias("submissions"),
        F.expr("count_if(excess > 1.5) as outliers"),
        F.expr("count_if(not is_verified) as unverified"),
        F.expr("count_if(verdict) as flagged"),
        F.expr("count_if(not verdict) as clean"),
    )
    submissions = join_lookup(submissions, shared_entries, "entry", "left", "score_id")
    leave_one_out_counts = {
        "other_flagged": F.expr("flagged - int(verdict is true)"),
        "other_clean": F.expr("clean - int(verdict is false)"),
    }
    return (
        join_lookup(
            submissions,
            player_stats,
            "player_id",
            "left",
            spread_by="score_id",
            keys_from=scores,
        )
        .withColumns(leave_one_out_counts)
        .select(
            "score_id",
            "submitted_at",
            "flagged_for_cheating",
            "verdict",
            *feature_columns(FEATURES),
        )
    )


def train(examples_df: DataFrame) -> PipelineModel:
    """Train a classifier on the labelled submissions from before the cutoff."""
    return fit_classifier(examples_df.dropna(subset="verdict"), FEATURES, "verdict")


def predict(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    return model.transform(examples_df).select(
        "score_id", "flagged_for_cheating", probability().alias("cheat_probability")
    )
