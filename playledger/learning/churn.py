"""Churn prediction for recently active players."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.learning.models import feature_columns, fit_classifier, probability
from playledger.settings import DEFAULTS, Settings
from playledger.vocabulary import PAID_CHANNELS

# Per-player session aggregates as of a cutoff; `ago` is 1 for the day before the cutoff.
_ACTIVITY_AGGREGATES = {
    "idle_days": "min(ago) filter (where ago > 0)",
    "days_played": "count_if(ago > 0)",
    "days_played_7": "count_if(ago between 1 and 7)",
    "days_played_30": "count_if(ago between 1 and 30)",
    "days_played_90": "count_if(ago between 1 and 90)",
    "sessions_30": "sum(sessions) filter (where ago between 1 and 30)",
    "crashes_30": "sum(crashes) filter (where ago between 1 and 30)",
}

FEATURES = {
    "idle_days": "idle_days",
    "log_idle_days": "ln(idle_days)",
    "usual_pauses_missed": "ln(1 + idle_days * days_played / greatest(tenure - idle_days, 7))",
    "days_played": "ln(days_played)",
    "days_played_7": "ln(1 + days_played_7)",
    "days_played_30": "ln(1 + days_played_30)",
    "days_played_90": "ln(1 + days_played_90)",
    "crash_rate": "try_divide(crashes_30, sessions_30)",
    "tenure": "ln(greatest(tenure, 1))",
    "spend": "ln(1 + greatest(spend, 0))",
    **{channel: f"acquisition_channel = '{channel}'" for channel in PAID_CHANNELS},
}


def training_cutoffs(cutoff: date, settings: Settings = DEFAULTS) -> list[date]:
    """Return the start date of each complete churn period between the reporting window start and ``cutoff``."""
    period = timedelta(days=settings.churn_days + 1)
    return [
        cutoff - period * (i + 1)
        for i in range((cutoff - settings.window_start) // period)
    ]


def examples(
    sessions: DataFrame,
    players: DataFrame,
    transactions: DataFrame,
    cutoffs: Sequence[date],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build one example per cutoff and player who was active in the preceding churn period.

    Features use only data from before the cutoff. ``days_to_return`` is the outcome: the number of
    days from the cutoff to the player's next session, or null if there is none.
    """
    exploded_cutoffs = F.explode(F.lit(list(cutoffs)))
    activity = (
        sessions.groupBy("player_id", "session_date")
        .agg(
            F.count("*").alias("sessions"), F.count_if("crashed_flag").alias("crashes")
        )
        .withColumn("cutoff", exploded_cutoffs)
        .withColumn("ago", F.datediff("cutoff", "session_date"))
        .groupBy("player_id", "cutoff")
        .agg(
            F.expr("min(-ago) filter (where ago <= 0) as days_to_return"),
            *(
                F.expr(f"{expression} as {name}")
                for name, expression in _ACTIVITY_AGGREGATES.items()
            ),
        )
        .filter(F.col("idle_days") <= settings.churn_days)
    )
    spend = (
        transactions.withColumn("cutoff", exploded_cutoffs)
        .filter("transaction_date < cutoff")
        .groupBy("player_id", "cutoff")
        .agg(F.sum("net_amount_usd").alias("spend"))
    )
    return (
        activity.join(spend, ["player_id", "cutoff"], "left")
        .join(
            players.select("player_id", "registered_at", "acquisition_channel"),
            "player_id",
        )
        .withColumn("tenure", F.datediff("cutoff", "registered_at"))
        .select("player_id", "cutoff", "days_to_return", *feature_columns(FEATURES))
    )


def train(
    examples_df: DataFrame, cutoff: date, settings: Settings = DEFAULTS
) -> PipelineModel:
    """Train a classifier on the examples whose churn period ends before ``cutoff``."""
    training_df = examples_df.filter(F.date_add("cutoff", settings.churn_days) < cutoff)
    is_churned = F.coalesce(F.col("days_to_return") > settings.churn_days, F.lit(True))
    return fit_classifier(
        training_df.withColumn("churned", is_churned), FEATURES, "churned"
    )


def predict(model: PipelineModel, examples_df: DataFrame, cutoff: date) -> DataFrame:
    """Return each player's churn probability at ``cutoff``, along with the outcome observed since."""
    return model.transform(examples_df.filter(F.col("cutoff") == cutoff)).select(
        "player_id",
        F.col("days_to_return").isNull().alias("is_churned"),
        probability().alias("churn_probability"),
    )
