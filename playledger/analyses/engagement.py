"""Engagement analyses: session volume, active players, audience overlap and concurrency."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.dates import (
    add_seconds,
    date_of,
    timestamp_ntz_literal,
    date_sequence,
)
from playledger.functions.numbers import zero_if_null, safe_divide
from playledger.metrics.definitions import SESSIONS, TRANSACTIONS
from playledger.metrics.evaluation import compute_metrics
from playledger.settings import DEFAULTS, Settings
from playledger.warehouse.reports import get_reporting_months

ROLLING_WINDOW_DAYS = (1, 7, 30)


def title_recency(titles: DataFrame) -> DataFrame:
    """Rank titles by lifetime sessions, with their lifecycle stage and days since the last session."""
    rank_window = Window.orderBy(F.desc("lifetime_sessions"), "title_id")
    return titles.select(
        F.row_number().over(rank_window).cast("bigint").alias("list_position"),
        "title_id",
        "title_name",
        "lifecycle_stage",
        "lifetime_sessions",
        "days_since_last_session",
    )


def title_session_share(
    sessions: DataFrame, titles: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each title's share of all sessions and its session count since the inactivity cutoff.

    The cutoff is the latest session date that would still leave a title idle long enough to sunset.
    """
    cutoff = settings.days_back(settings.sunset_idle_days + 1)
    session_stats = sessions.groupBy("title_id").agg(
        F.count("*").alias("sessions"),
        F.max("session_start_at").alias("last_session_at"),
        F.count_if(F.col("session_start_at") >= cutoff).alias("sessions_since_cutoff"),
    )
    return session_stats.join(titles, "title_id", "left").select(
        "title_id",
        "title_name",
        "sessions",
        safe_divide("sessions", F.sum("sessions").over(Window.partitionBy())).alias(
            "session_share"
        ),
        "last_session_at",
        "sessions_since_cutoff",
    )


def daily_activity(
    calendar: DataFrame, sessions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Join studio-wide player, session and revenue metrics to every calendar day in the history window."""
    metrics = [
        "monthly_active_players",
        "session_count",
        "paying_players",
        "net_revenue",
    ]
    daily_metrics = compute_metrics(
        {SESSIONS: sessions, TRANSACTIONS: transactions}, metrics, "day"
    )
    return (
        calendar.filter("is_within_history_window")
        .join(
            daily_metrics.withColumnRenamed("period_start", "date_day"),
            "date_day",
            "left",
        )
        .withColumns({metric: zero_if_null(metric) for metric in metrics})
        .withColumnRenamed("monthly_active_players", "active_players")
        .drop("is_within_history_window")
    )


def rolling_active_players(
    sessions: DataFrame, titles: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count exact 1-, 7- and 30-day active players per launched title for every day of the reporting window.

    Each session date starts an interval that ends at the player's next session date or when the rolling
    window expires. A player's intervals never overlap, so the counts are additive. Intervals are
    aggregated by start date and length before being exploded into days, avoiding a per-player fan-out.
    """
    max_window_days = max(ROLLING_WINDOW_DAYS)
    day = F.col("session_date")
    next_active_day = F.lead(day).over(
        Window.partitionBy("title_id", "player_id").orderBy(day)
    )
    interval_counts = (
        sessions.filter(
            day.between(
                settings.window_start - timedelta(days=max_window_days - 1),
                settings.window_end,
            )
        )
        .select("title_id", "player_id", day)
        .distinct()
        .withColumn(
            "length", F.least(F.datediff(next_active_day, day), F.lit(max_window_days))
        )
        .groupBy("title_id", day, "length")
        .count()
    )
    active_counts = (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
        )
        .groupBy("title_id", F.date_add(day, "age").alias("date_day"))
        .agg(
            *(
                F.expr(f"sum(if(age < {days}, count, 0)) as active_{days}d")
                for days in ROLLING_WINDOW_DAYS
            )
        )
    )
    date_spine = date_sequence(
        F.greatest("launch_date", F.lit(settings.window_start)),
        F.lit(settings.window_end),
        "1 day",
    )
    return (
        titles.select("title_id", F.explode(date_spine).alias("date_day"))
        .join(active_counts, ["title_id", "date_day"], "left")
        .fillna(0)
        .withColumn(
            "stickiness", safe_divide("active_1d", f"active_{max_window_days}d")
        )
    )


def monthly_player_flows(
    sessions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count monthly active, new, retained, returning and lapsed players for each title with sessions.

    Sessions before the reporting window still count as prior activity.
    """
    month = F.col("activity_month")
    previous_active_month = F.lag(month).over(
        Window.partitionBy("title_id", "player_id").orderBy(month)
    )
    by_month = (
        sessions.selectExpr("title_id", "player_id", "session_month as activity_month")
        .distinct()
        .withColumn("previous", previous_active_month)
        .groupBy("title_id", month)
        .agg(
            F.struct(
                F.count("*").alias("active"),
                F.count_if(F.col("previous").isNull()).alias("new"),
                F.count_if(F.col("previous") == F.add_months(month, -1)).alias(
                    "retained"
                ),
            ).alias("players")
        )
    )
    by_title = by_month.groupBy("title_id").agg(
        F.map_from_entries(F.collect_list(F.struct(month, "players"))).alias("months")
    )
    current = F.col("months")[month]
    previous = F.col("months")[F.add_months(month, -1)]
    return by_title.withColumn(
        "activity_month", F.explode(get_reporting_months(settings))
    ).select(
        "title_id",
        month,
        zero_if_null(current["active"]).alias("active_players"),
        zero_if_null(current["new"]).alias("new_players"),
        zero_if_null(current["retained"]).alias("retained_players"),
        zero_if_null(current["active"] - current["new"] - current["retained"]).alias(
            "returning_players"
        ),
        (zero_if_null(previous["active"]) - zero_if_null(current["retained"])).alias(
            "lapsed_players"
        ),
    )


def title_audience_overlap(sessions: DataFrame) -> DataFrame:
    """Count the players shared by each pair of titles, and how many played each title first.

    Players are grouped by the sequence in which they first played their titles. Pairs are generated
    once per distinct sequence, rather than per player or session.
    """
    first_play_rank = F.dense_rank().over(
        Window.partitionBy("player_id").orderBy("first_played")
    )
    title_sequences = (
        sessions.groupBy("player_id", "title_id")
        .agg(F.min("session_start_at").alias("first_played"))
        .select(
            "player_id",
            F.struct("title_id", first_play_rank.alias("place")).alias("title"),
        )
        .groupBy("player_id")
        .agg(F.sort_array(F.collect_list("title")).alias("titles"))
        .groupBy("titles")
        .agg(F.count("*").alias("players"))
    )
    # Include self-pairs, which give each title's audience size.
    pairs = (
        title_sequences.selectExpr(
            "players", "titles", "posexplode(titles) as (position, a)"
        )
        .selectExpr(
            "players", "a", "explode(slice(titles, position + 1, size(titles))) as b"
        )
        .groupBy(
            F.col("a.title_id").alias("title_a"), F.col("b.title_id").alias("title_b")
        )
        .agg(
            F.sum("players").alias("shared_players"),
            F.expr("sum(if(a.place < b.place, players, 0)) as a_first"),
            F.expr("sum(if(b.place < a.place, players, 0)) as b_first"),
        )
    )
    audience_size = F.expr("max(if(title_a = title_b, shared_players, null))")
    return (
        pairs.withColumns(
            {
                f"players_{side}": audience_size.over(
                    Window.partitionBy(f"title_{side}")
                )
                for side in "ab"
            }
        )
        .filter("title_a < title_b")
        .selectExpr(
            "title_a",
            "title_b",
            "players_a",
            "players_b",
            "shared_players",
            "shared_players / (players_a + players_b - shared_players) as overlap_share",
            "a_first",
            "b_first",
        )
    )


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Find each title's daily peak of concurrent valid sessions and the time it is first reached.

    Sessions are split at hour boundaries, so each hour starts from zero and can be processed
    independently with a sweep line over the net change at each timestamp.
    """
    # Represent times as offsets from a midnight origin, since interval arithmetic is calendar-independent.
    origin = timestamp_ntz_literal(date.min)
    one_hour = F.expr("interval 1 hour")
    start = F.col("start")
    end = F.col("end")
    hour = F.col("hour")
    hourly_segments = (
        sessions.filter("is_valid_session")
        .withColumn("start", F.col("session_start_at") - origin)
        .withColumn("end", add_seconds(start, F.col("duration_seconds")))
        .selectExpr(
            "*",
            "explode(sequence(start div interval 1 hour, `end` div interval 1 hour)) as hour_number",
        )
        .withColumn("hour", one_hour * F.col("hour_number"))
        .filter(hour < end)
    )
    segment_start = F.greatest(start, hour)
    segment_end = F.when(end < hour + one_hour, end)
    deltas = (
        hourly_segments.select(
            "title_id",
            hour,
            F.stack(F.lit(2), segment_start, F.lit(1), segment_end, F.lit(-1)).alias(
                "at", "change"
            ),
        )
        .dropna(subset="at")
        .groupBy("title_id", hour, "at")
        .agg(F.sum("change").alias("change"))
    )
    concurrent_sessions = F.sum("change").over(
        Window.partitionBy("title_id", hour).orderBy("at")
    )
    return (
        deltas.withColumn("running", concurrent_sessions)
        .filter("change > 0")
        .groupBy("title_id", date_of(origin + hour).alias("date_day"))
        .agg(F.expr("min(struct(-running as negated, at)) as peak"))
        .select(
            "title_id",
            "date_day",
            F.negative("peak.negated").alias("peak_sessions"),
            (origin + F.col("peak.at")).alias("peak_at"),
        )
    )
