"""Gap-based sessionization: group a player's consecutive sessions, across titles, into visits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.dates import add_seconds, time_bucket
from playledger.functions.play import is_valid_session
from playledger.settings import DEFAULTS, Settings

# An inactivity gap of at least this length ends a visit.
VISIT_GAP_SECONDS = 1_800


def single_session_visits(
    sessions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert each valid session with a non-null ``player_id`` into a single-session visit."""
    return sessions.filter(
        is_valid_session(settings) & F.col("player_id").isNotNull()
    ).select(
        "player_id",
        F.col("session_start_at").alias("visit_start_at"),
        add_seconds("session_start_at", F.col("duration_seconds")).alias(
            "visit_end_at"
        ),
        F.lit(1).alias("sessions"),
        F.array("title_id").alias("titles"),
    )


def merge_visits(visits: DataFrame) -> DataFrame:
    """Merge each player's visits that overlap or are less than ``VISIT_GAP_SECONDS`` apart.

    Visits that start in the same gap-sized time bucket always merge, so they are pre-aggregated
    before the shuffle. This bounds the rows in each player's window partition by the number of time
    buckets and titles, even for an always-active account.
    """
    start = F.col("visit_start_at")
    visit_aggs = {
        "visit_start_at": F.min(start),
        "visit_end_at": F.max("visit_end_at"),
        "sessions": F.sum("sessions"),
    }
    start_bucket = time_bucket(start, VISIT_GAP_SECONDS)
    player_window = Window.partitionBy("player_id").orderBy(start)
    max_prior_end = F.max("visit_end_at").over(
        player_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # A window costs one extra sort. A groupBy with collect_set would sort twice and serialize every set.
    visit_window = Window.partitionBy("player_id", "visit").orderBy(start)
    full_visit_window = visit_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        visits.groupBy("player_id", start_bucket, "titles")
        .agg(*(expr.alias(name) for name, expr in visit_aggs.items()))
        .withColumn(
            "after_break", start >= add_seconds(max_prior_end, VISIT_GAP_SECONDS)
        )
        .withColumn("visit", F.count_if("after_break").over(player_window))
        .select(
            "player_id",
            *(
                expr.over(full_visit_window).alias(name)
                for name, expr in visit_aggs.items()
            ),
            F.collect_set("titles").over(full_visit_window).alias("titles"),
            F.row_number().over(visit_window).alias("piece"),
        )
        .filter("piece = 1")
        .select(
            "player_id",
            *visit_aggs,
            F.array_distinct(F.flatten("titles")).alias("titles"),
        )
    )


def summarize_visits(visits: DataFrame) -> DataFrame:
    return visits.withColumn("titles_played", F.size("titles").cast("bigint")).drop(
        "titles"
    )


def play_visits(sessions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per visit with its start, end, session count and distinct title count."""
    return summarize_visits(merge_visits(single_session_visits(sessions, settings)))
