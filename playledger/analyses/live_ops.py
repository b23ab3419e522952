"""Live ops analyses: crash rates, review ratings, rollbacks and client versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.dates import add_days, date_of
from playledger.functions.numbers import safe_divide
from playledger.functions.text import blank_to_null
from playledger.operators.joins import join_asof, join_intervals
from playledger.settings import DEFAULTS, Settings
from playledger.vocabulary import RATINGS
from playledger.warehouse.facts import (
    RELEASE_WINDOW_DAYS,
    join_release_windows,
    pivot_before_after,
)

# Default version for titles with no versioned release.
INITIAL_VERSION = "1.0.0"


def crash_rate_by_release(session_facts: DataFrame) -> DataFrame:
    """Compute crash rates by release, platform and device, along with each release's overall rate.

    ``other_version_sessions`` counts sessions whose client version is known and differs from the release version.
    """
    is_version_mismatch = F.expr(
        "app_version <> release_version_in_effect and trim(app_version) <> '' and trim(release_version_in_effect) <> ''"
    )
    device_stats = session_facts.groupBy(
        "title_id", "release_id_in_effect", "platform_id", "device_model"
    ).agg(
        F.count("*").alias("sessions"),
        F.count_if("crashed_flag").alias("crashes"),
        F.count_distinct(F.when(F.col("crashed_flag"), F.col("player_id"))).alias(
            "crashed_players"
        ),
        F.count_if(is_version_mismatch).alias("other_version_sessions"),
    )
    by_release = Window.partitionBy("title_id", "release_id_in_effect")
    return device_stats.select(
        *device_stats.columns[:-1],
        safe_divide("crashes", "sessions").alias("crash_rate"),
        safe_divide(
            F.sum("crashes").over(by_release), F.sum("sessions").over(by_release)
        ).alias("release_crash_rate"),
        "other_version_sessions",
    )


def rating_change_by_release(
    releases: DataFrame, reviews: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare a title's average store rating before and after each release, ignoring out-of-range ratings."""
    rating_stats = (
        join_release_windows(
            reviews.filter(F.col("rating").isin(*RATINGS)),
            releases,
            "reviewed_at",
            settings,
        )
        .groupBy("release_id", "is_after")
        .agg(F.count("*").alias("reviews"), F.avg("rating").alias("avg_rating"))
    )
    return (
        releases.select("release_id", "title_id", "released_at")
        .join(pivot_before_after(rating_stats), "release_id", "left")
        .fillna(0, ["reviews_10d_before", "reviews_10d_after"])
        .withColumn(
            "avg_rating_delta",
            F.col("avg_rating_10d_after") - F.col("avg_rating_10d_before"),
        )
    )


def rollback_recovery(
    releases: DataFrame, sessions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each rollback, count crashes on the reverted release and the affected players who returned afterwards."""
    by_title = Window.partitionBy("title_id")
    prior_releases_window = by_title.orderBy("instant").rangeBetween(
        Window.unboundedPreceding, -1
    )
    rollbacks = (
        releases.withColumn(
            "instant", F.dense_rank().over(by_title.orderBy("released_at"))
        )
        .withColumn(
            "undone",
            F.max(F.struct("released_at", "release_id")).over(prior_releases_window),
        )
        .filter("is_rollback")
    )
    intervals = rollbacks.dropna(subset="undone").select(
        "release_id",
        "title_id",
        "released_at",
        F.col("undone.released_at").alias("starts_at"),
        add_days("released_at", RELEASE_WINDOW_DAYS).alias("ends_at"),
    )
    is_pre_rollback = F.col("session_start_at") < F.col("released_at")
    has_crashed = F.col("bad_crashes") > 0
    crash_stats = (
        join_intervals(
            sessions, intervals, "title_id", "session_start_at", settings.horizon
        )
        .groupBy("release_id", "player_id")
        .agg(
            F.count_if(is_pre_rollback).alias("bad_sessions"),
            F.count_if(is_pre_rollback & F.col("crashed_flag")).alias("bad_crashes"),
            F.max(~is_pre_rollback).alias("came_back"),
        )
        .groupBy("release_id")
        .agg(
            F.sum("bad_sessions").alias("bad_sessions"),
            F.sum("bad_crashes").alias("bad_crashes"),
            F.count_if(has_crashed).alias("crashed_players"),
            F.count_if(has_crashed & F.col("came_back")).alias("recovered_players"),
        )
    )
    rollback_keys = rollbacks.selectExpr(
        "release_id", "title_id", "undone.release_id as undone_release_id"
    )
    return rollback_keys.join(crash_stats, "release_id", "left").fillna(0)


def backfill_app_version(
    sessions: DataFrame, releases: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill missing client versions with the version in effect on the session date.

    A release is effective from the start of its release date. A title's first version also covers all earlier dates.
    """
    order_cols = ["released_at", "release_id"]
    is_first = (
        F.row_number().over(Window.partitionBy("title_id").orderBy(*order_cols)) == 1
    )
    versions = releases.dropna(subset="app_version").select(
        "title_id",
        *order_cols,
        F.when(~is_first, date_of("released_at")).alias("since"),
        F.col("app_version").alias("version"),
    )
    derived_version = F.coalesce("version", F.lit(INITIAL_VERSION))
    is_missing = blank_to_null("app_version").isNull()
    return join_asof(
        sessions,
        versions,
        "title_id",
        "session_start_at",
        ["since", *order_cols],
        settings.horizon,
    ).select(
        "session_id",
        "title_id",
        derived_version.alias("derived_version"),
        F.when(is_missing, derived_version)
        .otherwise(F.col("app_version"))
        .alias("app_version"),
        is_missing.alias("was_backfilled"),
    )
