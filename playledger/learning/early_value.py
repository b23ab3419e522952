"""Predict a new player's spend on days 7 to 59 from their first week of activity."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.dates import date_of, days_between
from playledger.functions.numbers import zero_if_null, sum_where
from playledger.functions.revenue import is_transaction_type
from playledger.learning.models import feature_columns, fit
from playledger.vocabulary import CATALOG_TYPES, LIVE_SERVICE_TYPES, PAID_CHANNELS
from playledger.warehouse.facts import with_registration_time

# Days since registration; the registration date is day 0.
LAST_OBSERVED_DAY = 6
LAST_PREDICTED_DAY = 59

# Log-transform amounts so that an outlier account cannot get an extreme prediction.
FEATURES = {
    "live_spend": "ln(1 + greatest(live_spend, 0))",
    "live_spend_squared": "pow(ln(1 + greatest(live_spend, 0)), 2)",
    "live_spend_by_days_played": "ln(1 + greatest(live_spend, 0)) * days_played",
    "live_purchases": "ln(1 + live_purchases)",
    "catalog_spend": "ln(1 + greatest(catalog_spend, 0))",
    "sessions": "ln(1 + sessions)",
    "days_played": "days_played",
    "last_day_played": "last_day_played",
    **{channel: f"acquisition_channel = '{channel}'" for channel in PAID_CHANNELS},
}


def examples(
    players: DataFrame, sessions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Build first-week features for every account, labelled with its subsequent revenue, ``actual_net_usd``."""
    day = F.col("day")
    activity = (
        with_registration_time(sessions, players, "session_id")
        .withColumn("day", days_between("registered_at", "session_date").cast("int"))
        .filter(day.between(0, LAST_OBSERVED_DAY))
        .groupBy("player_id")
        .agg(
            F.count("*").alias("sessions"),
            F.expr("bit_count(bit_or(shiftleft(1, day))) as days_played"),
            F.max(day).alias("last_day_played"),
        )
    )
    is_observed = day <= LAST_OBSERVED_DAY
    is_observed_live_service = is_observed & is_transaction_type(*LIVE_SERVICE_TYPES)
    spend = (
        with_registration_time(transactions, players, "transaction_id")
        .withColumn("day", days_between("registered_at", "transaction_date"))
        .filter(day <= LAST_PREDICTED_DAY)
        .groupBy("player_id")
        .agg(
            sum_where("net_amount_usd", is_observed_live_service).alias("live_spend"),
            F.count_if(is_observed_live_service).alias("live_purchases"),
            sum_where(
                "net_amount_usd", is_observed & is_transaction_type(*CATALOG_TYPES)
            ).alias("catalog_spend"),
            sum_where("net_amount_usd", ~is_observed).alias("later_net"),
        )
    )
    return (
        players.join(activity, "player_id", "left")
        .join(spend, "player_id", "left")
        .select(
            "player_id",
            date_of("registered_at").alias("registered_on"),
            zero_if_null("later_net").alias("actual_net_usd"),
            *feature_columns(FEATURES),
        )
    )


def train(examples_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression in a single pass using the normal equation solver."""
    return fit(
        LinearRegression(solver="normal", regParam=0.1),
        examples_df,
        FEATURES,
        "actual_net_usd",
    )


def predict(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    return model.transform(examples_df).selectExpr(
        "player_id", "actual_net_usd", "prediction as predicted_net_usd"
    )
