"""Dimension tables: calendar, platform, SKU, title and player."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.functions.dates import (
    is_weekend,
    iso_weekday,
    timestamp_ntz_literal,
    month_start,
    period_start,
)
from playledger.functions.numbers import zero_if_null
from playledger.functions.play import days_since
from playledger.functions.text import legacy_sku_id
from playledger.settings import DEFAULTS, Settings
from playledger.warehouse import layouts

AMOUNT_TYPE = "decimal(12,2)"


def calendar_dimension(spark: SparkSession, settings: Settings = DEFAULTS) -> DataFrame:
    """Build one row per day from the start of the reporting window, with three-letter month and day names."""
    offsets = spark.range(
        0, (settings.calendar_end - settings.window_start).days, numPartitions=1
    )
    day = F.date_add(F.lit(settings.window_start), F.col("id").cast("int"))
    return offsets.select(
        day.alias("date_day"),
        F.year(day).cast("bigint").alias("year_number"),
        F.quarter(day).cast("bigint").alias("quarter_number"),
        F.month(day).cast("bigint").alias("month_number"),
        F.monthname(day).alias("month_name"),
        F.day(day).cast("bigint").alias("day_of_month"),
        iso_weekday(day).alias("day_of_week_iso"),
        F.dayname(day).alias("day_name"),
        is_weekend(day).alias("is_weekend"),
        *(
            period_start(day, grain).alias(f"{grain}_start_date")
            for grain in ("week", "month", "quarter")
        ),
        (day <= settings.window_end).alias("is_within_history_window"),
    )


def count_rows_outside_calendar(
    sessions: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> dict[str, int]:
    """Count the sessions and cleaned transactions whose UTC date is outside the calendar dimension, keyed by feed."""
    start = timestamp_ntz_literal(settings.window_start)
    end = timestamp_ntz_literal(settings.calendar_end)
    inputs_by_feed = {
        "raw_play_sessions": (sessions, "session_start_at"),
        "raw_transactions": (transactions, "transaction_at"),
    }
    return {
        feed: df.filter((F.col(time_col) < start) | (F.col(time_col) >= end)).count()
        for feed, (df, time_col) in inputs_by_feed.items()
    }


def platform_dimension(platforms: DataFrame) -> DataFrame:
    return layouts.PLATFORM_DIMENSION.select(platforms)


def sku_dimension(skus: DataFrame, titles: DataFrame) -> DataFrame:
    """Build one row per SKU, with its title name and pre-migration ID."""
    skus_with_titles = skus.join(
        titles.select("title_id", "title_name"), "title_id", "left"
    )
    return layouts.SKU_DIMENSION.select(
        skus_with_titles.withColumns(
            {
                "price_usd": F.col("price_usd").cast(AMOUNT_TYPE),
                "legacy_sku_id": legacy_sku_id("sku_id"),
            }
        )
    )


def _classify_lifecycle_stage(settings: Settings) -> Column:
    """Classify recently launched titles by age and older titles by recent player activity."""
    age_days = F.col("days_since_launch")
    inactive_days = F.col("days_since_last_session")
    return (
        F.when(age_days <= settings.launch_window_days, "launch_window")
        .when(age_days <= settings.growth_days, "growth")
        .when(
            inactive_days.isNull() | (inactive_days > settings.sunset_idle_days),
            "sunset_candidate",
        )
        .when(F.col("active_players_last_90d") >= settings.min_active_players, "mature")
        .otherwise("declining")
    )


def title_dimension(
    titles: DataFrame,
    title_activity: DataFrame,
    title_platforms: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build one row per title, with platform coverage, activity, reviews and lifecycle stage.

    Titles with no sessions report no reviews.
    """
    platform_coverage = title_platforms.groupBy("title_id").agg(
        F.count("*").alias("platform_count"),
        F.min("platform_launch_date").alias("earliest_platform_launch_date"),
    )
    zero_fill_columns = (
        "platform_count",
        "lifetime_sessions",
        "lifetime_players",
        "sessions_last_60d",
        "active_players_last_90d",
        "review_count",
    )
    return layouts.TITLE_DIMENSION.select(
        titles.join(title_activity, "title_id", "left")
        .join(platform_coverage, "title_id", "left")
        .withColumns(
            {
                **{name: zero_if_null(name) for name in zero_fill_columns},
                "list_price_usd": F.col("list_price_usd").cast(AMOUNT_TYPE),
                "days_since_launch": days_since("launch_date", settings),
            }
        )
        .withColumn("lifecycle_stage", _classify_lifecycle_stage(settings))
    )


def players_with_spend(players: DataFrame, player_spend: DataFrame) -> DataFrame:
    """Add lifetime value and payer segment to every player, including those who never paid."""
    zero_fill_columns = (
        "live_service_net_usd",
        "lifetime_net_revenue_usd",
        "lifetime_studio_net_usd",
    )
    return players.join(player_spend, "player_id", "left").withColumns(
        {
            **{name: zero_if_null(name) for name in zero_fill_columns},
            "payer_segment": F.coalesce("payer_segment", F.lit("non_payer")),
            "is_payer": F.coalesce("is_payer", F.lit(False)),
        }
    )


def player_dimension(
    players: DataFrame,
    player_activity: DataFrame,
    player_spend: DataFrame,
    titles: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build one row per player, with acquisition details, lifetime activity and lifetime value. Email is excluded.

    Churn is based only on session activity, regardless of ``account_status``.
    """
    favorite_title_lookup = titles.selectExpr(
        "title_id as favorite_title_id", "title_name as favorite_title_name"
    )
    zero_fill_columns = (
        "lifetime_sessions",
        "lifetime_valid_sessions",
        "lifetime_play_minutes",
        "distinct_titles_played",
    )
    inactive_days = days_since("last_session_at", settings)
    return layouts.PLAYER_DIMENSION.select(
        players_with_spend(players, player_spend)
        .join(
            player_activity.join(favorite_title_lookup, "favorite_title_id", "left"),
            "player_id",
            "left",
        )
        .withColumns(
            {
                **{name: zero_if_null(name) for name in zero_fill_columns},
                "registration_cohort_month": month_start("registered_at"),
                "age_years": F.try_subtract(F.lit(settings.as_of.year), "birth_year"),
                "days_since_last_session": inactive_days,
                "is_churned": F.coalesce(
                    inactive_days > settings.churn_days, F.lit(True)
                ),
            }
        )
    )
