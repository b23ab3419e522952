"""Lifetime and monthly rollups of play activity and spend, shared by the dimensions and reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.numbers import rounded_ratio, total, sum_where
from playledger.functions.play import days_since
from playledger.functions.revenue import is_reversal, is_transaction_type, payer_segment
from playledger.settings import DEFAULTS, Settings

PLAY_GROUP_KEYS = ("player_id", "title_id", "platform_id")


def valid_minutes() -> Column:
    """Sum the minutes of valid sessions in a group. Each duration is rounded before summing."""
    return sum_where("session_duration_minutes", F.col("is_valid_session"))


def _play_aggregations() -> list[Column]:
    return [
        F.count("*").alias("sessions"),
        F.count_if("is_valid_session").alias("valid_sessions"),
        valid_minutes().alias("valid_minutes"),
        F.min("session_start_at").alias("first_session_at"),
        F.max("session_start_at").alias("last_session_at"),
    ]


def monthly_play(sessions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate sessions to one row per title, player and month.

    Title and studio reports build on this rollup, which avoids skew: even the most active player has only a few rows.
    """
    return sessions.groupBy(
        "title_id", "player_id", F.col("session_month").alias("activity_month")
    ).agg(
        *_play_aggregations(),
        F.count_if(F.col("session_date") >= settings.days_back(60)).alias(
            "sessions_last_60d"
        ),
    )


def aggregate_play_totals(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions to one row per player, title and platform."""
    return sessions.groupBy(*PLAY_GROUP_KEYS).agg(*_play_aggregations())


def merge_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge play or spend totals from multiple loads: min for ``first_*``, max for ``last_*`` and sum otherwise."""
    agg_by_prefix = {"first": F.min, "last": F.max}
    metric_dtypes = (
        (name, data_type) for name, data_type in totals.dtypes if name not in keys
    )
    return totals.groupBy(*keys).agg(
        *(
            agg_by_prefix.get(name.split("_")[0], F.sum)(name)
            .cast(data_type)
            .alias(name)
            for name, data_type in metric_dtypes
        )
    )


def player_activity(sessions: DataFrame) -> DataFrame:
    """Return lifetime play metrics for each player with at least one session."""
    # Repartition by player so both window functions and the final aggregation share one shuffle.
    return aggregate_lifetime_play(
        aggregate_play_totals(sessions).repartition("player_id")
    )


def aggregate_lifetime_play(play_totals: DataFrame) -> DataFrame:
    """Roll up the output of ``aggregate_play_totals`` to one row per player.

    The favorite title and primary platform are those with the most sessions, valid or not.
    Ties are broken by the smallest ID.
    """
    with_session_counts = play_totals.selectExpr(
        "*",
        "sum(sessions) over (partition by player_id, title_id) as of_title",
        "sum(sessions) over (partition by player_id, platform_id) as on_platform",
    )
    return with_session_counts.groupBy("player_id").agg(
        F.sum("sessions").alias("lifetime_sessions"),
        F.sum("valid_sessions").alias("lifetime_valid_sessions"),
        total("valid_minutes").alias("lifetime_play_minutes"),
        F.size(F.collect_set("title_id"))
        .cast("bigint")
        .alias("distinct_titles_played"),
        F.min("first_session_at").alias("first_session_at"),
        F.max("last_session_at").alias("last_session_at"),
        F.expr("min_by(title_id, (-of_title, title_id)) as favorite_title_id"),
        F.expr(
            "min_by(platform_id, (-on_platform, platform_id)) as primary_platform_id"
        ),
    )


def player_spend(transactions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return lifetime spend by revenue stream and the payer segment for each player with a transaction."""
    return with_payer_tier(aggregate_spend_totals(transactions), settings)


def aggregate_spend_totals(transactions: DataFrame) -> DataFrame:
    net_amount = F.col("net_amount_usd")
    return transactions.groupBy("player_id").agg(
        sum_where(net_amount, F.col("is_live_service_revenue")).alias(
            "live_service_net_usd"
        ),
        total(net_amount).alias("lifetime_net_revenue_usd"),
        total("studio_net_revenue_usd").alias("lifetime_studio_net_usd"),
        sum_where(net_amount, is_transaction_type("premium_purchase")).alias(
            "premium_net_usd"
        ),
        sum_where(net_amount, is_transaction_type("iap")).alias("iap_net_usd"),
        sum_where(net_amount, is_transaction_type("season_pass")).alias(
            "season_pass_net_usd"
        ),
        sum_where(net_amount, is_transaction_type("dlc")).alias("dlc_net_usd"),
        sum_where("gross_amount_usd", is_reversal()).alias("refunded_gross_usd"),
        F.count("*").alias("lifetime_transactions"),
        F.min(F.when(F.col("is_first_purchase"), F.col("transaction_at"))).alias(
            "first_purchase_at"
        ),
    )


def with_payer_tier(spend: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return spend.withColumns(
        {
            "payer_segment": payer_segment("live_service_net_usd", settings),
            "is_payer": F.col("live_service_net_usd") >= settings.minnow_floor_usd,
        }
    )


def mean_rating(precision: int) -> Column:
    """Return a group's mean rating rounded to two decimals. Out-of-range ratings are included."""
    return rounded_ratio(
        F.sum(F.col("rating").cast("decimal(19,0)")), F.count("rating"), 2, precision
    )


def title_activity(
    play: DataFrame, reviews: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lifetime and recent play metrics and review scores for each title in the ``monthly_play`` rollup.

    The lookback windows have no upper bound, so sessions after the analysis date are also counted.
    """
    player_totals = play.groupBy("title_id", "player_id").agg(
        F.sum("sessions").alias("sessions"),
        F.min("first_session_at").alias("first_session_at"),
        F.max("last_session_at").alias("last_session_at"),
        F.sum("sessions_last_60d").alias("sessions_last_60d"),
    )
    play_metrics = player_totals.groupBy("title_id").agg(
        F.sum("sessions").alias("lifetime_sessions"),
        F.count("*").alias("lifetime_players"),
        F.min("first_session_at").alias("first_session_at"),
        F.max("last_session_at").alias("last_session_at"),
        F.sum("sessions_last_60d").alias("sessions_last_60d"),
        F.count_if(F.col("last_session_at") >= settings.days_back(90)).alias(
            "active_players_last_90d"
        ),
    )
    review_metrics = reviews.groupBy("title_id").agg(
        mean_rating(precision=4).alias("avg_review_rating"),
        F.count("*").alias("review_count"),
        rounded_ratio(F.count_if("is_recommended"), F.count("*"), 4, precision=5).alias(
            "recommend_rate"
        ),
    )
    days_since_last_session = days_since("last_session_at", settings)
    return play_metrics.join(review_metrics, "title_id", "left").withColumn(
        "days_since_last_session", days_since_last_session
    )
