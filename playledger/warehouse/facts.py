"""Builders for the session, transaction, score and release fact tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.dates import (
    date_of,
    is_weekend,
    month_start,
    period_start,
    week_offset,
)
from playledger.functions.numbers import zero_if_null, rounded_ratio
from playledger.functions.play import is_valid_session, session_minutes
from playledger.functions.revenue import (
    is_transaction_type,
    revenue_stream,
    signed_amount,
)
from playledger.operators.joins import join_asof, join_band, join_lookup
from playledger.operators.ranking import percent_rank, with_rank_counts
from playledger.operators.sizing import fits_broadcast, fits_hash_join
from playledger.settings import DEFAULTS, Settings
from playledger.vocabulary import LIVE_SERVICE_TYPES, REVERSAL_TYPES
from playledger.warehouse import layouts

# Days before and after a release used for its metrics. The ``_10d_`` column names hard-code this value.
RELEASE_WINDOW_DAYS = 10


def with_registration_time(
    events: DataFrame,
    players: DataFrame,
    event_id_col: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``registered_at`` by inner-joining events to players, unless the column is already present."""
    if "registered_at" in events.columns:
        return events
    registrations = players.select("player_id", "registered_at")
    if not fits_broadcast(registrations) and fits_hash_join(registrations):
        # Use a shuffle hash join: a sort-merge join would sort every event with all of its columns.
        registrations = registrations.hint("shuffle_hash")
    return join_lookup(
        events,
        registrations,
        "player_id",
        "inner",
        spread_by=event_id_col,
        keys_from=keys_from,
    )


def with_session_metrics(
    sessions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add date, duration and validity columns to cleaned sessions. No join is required."""
    start = F.col("session_start_at")
    return sessions.withColumns(
        {
            "session_date": date_of(start),
            "session_week": period_start(start, "week"),
            "session_month": month_start(start),
            "is_weekend_session": is_weekend(start),
            "session_duration_minutes": session_minutes(),
            "is_valid_session": is_valid_session(settings),
        }
    )


def enrich_sessions(
    sessions: DataFrame,
    players: DataFrame,
    settings: Settings = DEFAULTS,
    deliveries: DataFrame | None = None,
) -> DataFrame:
    """Add date, duration, validity and registration cohort columns to cleaned sessions.

    Sessions with a null or unmatched ``player_id`` are dropped. Pass the raw feed as ``deliveries``
    to detect skewed player keys without deduplicating it first.
    """
    cohort_columns = {
        "registration_cohort_month": month_start("registered_at"),
        "week_offset_from_registration": week_offset(
            "registered_at", "session_start_at"
        ),
    }
    return with_session_metrics(
        with_registration_time(sessions, players, "session_id", deliveries), settings
    ).withColumns(cohort_columns)


def session_facts(
    enriched_sessions: DataFrame, releases: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the session facts by as-of joining each session to the release in effect at its start time."""
    versions = releases.selectExpr(
        "title_id",
        "released_at",
        "release_id as release_id_in_effect",
        "app_version as release_version_in_effect",
    )
    order_cols = ["released_at", "release_id_in_effect"]
    return layouts.SESSION_FACTS.select(
        join_asof(
            enriched_sessions,
            versions,
            "title_id",
            "session_start_at",
            order_cols,
            settings.horizon,
        )
    )


def classify_transactions(transactions: DataFrame) -> DataFrame:
    """Add the revenue stream and signed revenue, before and after the billed platform fee, to cleaned transactions.

    Reversals do not reference the original transaction, so all of them count against live-service revenue.
    """
    amount_after_fee = (F.col("gross_amount_usd") - F.col("platform_fee_usd")).cast(
        "decimal(12,2)"
    )
    return transactions.withColumns(
        {
            "net_amount_usd": signed_amount("gross_amount_usd"),
            "signed_platform_fee_usd": signed_amount("platform_fee_usd"),
            "studio_net_revenue_usd": signed_amount(amount_after_fee),
            "revenue_stream_group": revenue_stream(),
            "is_live_service_revenue": is_transaction_type(
                *LIVE_SERVICE_TYPES, *REVERSAL_TYPES
            ),
        }
    )


def transaction_facts(transactions: DataFrame) -> DataFrame:
    """Build the transaction facts with revenue classification and UTC dates, keeping rows of unknown players."""
    date_columns = {
        "transaction_date": date_of("transaction_at"),
        "transaction_month": month_start("transaction_at"),
    }
    return layouts.TRANSACTION_FACTS.select(
        classify_transactions(transactions).withColumns(date_columns)
    )


def score_facts(scores: DataFrame) -> DataFrame:
    """Build the score facts, ranking unflagged submissions within each leaderboard.

    Rows where ``flagged_for_cheating`` is true or null are kept with a null rank and do not affect other ranks.
    """
    ranked_scores = with_rank_counts(
        scores.drop("loaded_at"),
        "score_value",
        ["leaderboard_id", "flagged_for_cheating"],
    )
    is_unflagged = ~F.col("flagged_for_cheating")
    return layouts.SCORE_FACTS.select(
        ranked_scores.withColumns(
            {
                "submitted_date": date_of("submitted_at"),
                "leaderboard_rank": F.when(is_unflagged, F.col("rows_above") + 1),
                "score_percentile": F.when(
                    is_unflagged, percent_rank("rows_below", "group_rows")
                ),
            }
        )
    )


def join_release_windows(
    events: DataFrame, releases: DataFrame, time_col: str, settings: Settings
) -> DataFrame:
    """Range-join events to their title's release windows, adding ``release_id`` and ``is_after``.

    An event can fall in several overlapping windows, so results must never be summed across releases.
    """
    release_times = releases.select("release_id", "title_id", "released_at")
    joined = join_band(
        events,
        release_times,
        "title_id",
        time_col,
        "released_at",
        RELEASE_WINDOW_DAYS,
        settings.horizon,
    )
    return joined.withColumn("is_after", F.col(time_col) >= F.col("released_at"))


def pivot_before_after(window_metrics: DataFrame) -> DataFrame:
    """Pivot rows keyed by ``release_id`` and ``is_after`` into ``_10d_before`` and ``_10d_after`` columns."""
    metric_cols = window_metrics.drop("release_id", "is_after").columns
    return window_metrics.groupBy("release_id").agg(
        *(
            F.expr(f"max({metric}) filter (where {condition}) as {metric}_10d_{period}")
            for metric in metric_cols
            for period, condition in (("before", "not is_after"), ("after", "is_after"))
        )
    )


def release_facts(
    releases: DataFrame, sessions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the release facts with pre- and post-release engagement and crash metrics, plus schedule variance."""
    valid_minutes = F.when(F.col("is_valid_session"), F.col("session_duration_minutes"))
    window_metrics = (
        join_release_windows(sessions, releases, "session_start_at", settings)
        .groupBy("release_id", "is_after")
        .agg(
            F.count("*").alias("sessions"),
            F.count_distinct("player_id").alias("active_players"),
            F.count_if("crashed_flag").alias("crashes"),
            rounded_ratio(
                F.sum(valid_minutes), F.count(valid_minutes), 2, precision=12
            ).alias("avg_minutes"),
        )
        .withColumn("crash_rate", rounded_ratio("crashes", "sessions", 4, precision=6))
    )
    count_cols = [
        f"{name}_10d_{period}"
        for name in ("sessions", "active_players", "crashes")
        for period in ("before", "after")
    ]
    schedule_variance = F.try_subtract("dev_days_actual", "dev_days_estimated")
    session_delta = F.col("sessions_10d_after") - F.col("sessions_10d_before")
    return layouts.RELEASE_FACTS.select(
        releases.join(pivot_before_after(window_metrics), "release_id", "left")
        .withColumns({name: zero_if_null(name) for name in count_cols})
        .withColumns(
            {
                "released_date": date_of("released_at"),
                "dev_days_variance": schedule_variance,
                "dev_days_variance_pct": rounded_ratio(
                    schedule_variance, "dev_days_estimated", 4, precision=9
                ),
                "is_over_budget": F.col("dev_days_actual")
                > F.col("dev_days_estimated"),
                "session_count_delta": session_delta,
                "made_engagement_worse": (session_delta < 0)
                | _is_crash_rate_regression(settings),
            }
        )
    )


def _is_crash_rate_regression(settings: Settings) -> Column:
    """Return whether the unrounded crash rate rose by more than ``settings.crash_rate_jump``.

    A window with no sessions has a rate of 0. The rates are cross-multiplied so that rounding error
    cannot flag an increase exactly equal to the threshold.
    """
    sessions_before, sessions_after = (
        F.expr(f"cast(greatest(sessions_10d_{period}, 1) as decimal(16,0))")
        for period in ("before", "after")
    )
    scaled_increase = (
        F.col("crashes_10d_after") * sessions_before
        - F.col("crashes_10d_before") * sessions_after
    )
    numerator, denominator = settings.crash_rate_jump.as_integer_ratio()
    return scaled_increase * denominator > sessions_before * sessions_after * numerator
