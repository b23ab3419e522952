"""Streaming jobs over the session feed: session facts, crash alerts and visits."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.analyses.visits import (
    VISIT_GAP_SECONDS,
    merge_visits,
    single_session_visits,
    summarize_visits,
)
from playledger.functions.dates import add_seconds
from playledger.functions.numbers import safe_divide
from playledger.operators.joins import prefilter_lookup, union_all
from playledger.settings import Settings
from playledger.sources.changelog import (
    ChangeLog,
    month_partition_id,
    get_affected_partitions,
)
from playledger.sources.feeds import read_feed
from playledger.streaming.deliveries import (
    SessionLog,
    track_session_state,
    get_replaced_session_keys,
    get_deliveries_to_upsert,
)
from playledger.streaming.job import FeedReader, StreamJob, cached
from playledger.warehouse import cleaning, facts, layouts

_DAYS_PER_MONTH = 31


class SessionFactsStream(StreamJob):
    """Maintains the session fact table, enriched with the player and release feeds in ``static_dir``.

    ``static_dir`` defaults to the landing folder. Both feeds are reread for every batch and should
    be loaded before the sessions that reference them.
    """

    columns = layouts.SESSION_FACTS.columns
    key = ("session_id",)

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        folder: str,
        settings: Settings | None = None,
        static_dir: str | None = None,
    ) -> None:
        super().__init__(spark, landing, folder, settings)
        self.static_dir = static_dir or landing

    def part(self) -> Column:
        return month_partition_id("session_start_at")

    def source(self, feeds: FeedReader) -> DataFrame:
        return track_session_state(feeds("raw_play_sessions"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        players = cleaning.clean_players(
            read_feed(self.spark, self.static_dir, "raw_players")
        )
        releases = cleaning.clean_releases(
            read_feed(self.spark, self.static_dir, "raw_releases")
        )
        with cached(get_deliveries_to_upsert(batch)) as upserts:
            players = prefilter_lookup(
                players.select("player_id", "registered_at"), upserts, "player_id"
            )
            df = facts.session_facts(
                facts.enrich_sessions(upserts, players, self.settings),
                releases,
                self.settings,
            )
            # A delivery with an unknown player produces no fact row, but still deletes the row it supersedes.
            self.table.write(batch_id, df, deletes=get_replaced_session_keys(upserts))


class CrashAlertsStream(StreamJob):
    """Maintains alerts for the 24-hour sliding windows in which a title's crash rate exceeds the threshold.

    Window counts are updated incrementally by adding new deliveries and subtracting superseded ones, so an
    alert is retracted if late data invalidates it.
    """

    columns = "title_id string, window_start timestamp_ntz, sessions bigint, crashes bigint, crash_rate double"
    key = ("title_id", "window_start")

    window_length = "24 hours"
    window_step = "6 hours"
    min_sessions = 5

    @cached_property
    def sessions(self) -> SessionLog:
        return SessionLog(self, "title_id string, crashed_flag boolean")

    @cached_property
    def windows(self) -> ChangeLog:
        return self.change_log("windows", self.columns, self.key)

    def source(self, feeds: FeedReader) -> DataFrame:
        return self.sessions.source(feeds)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        upserted, superseded = self.sessions.record(batch, batch_id)
        deltas = (
            union_all(
                [
                    upserted.withColumn("sessions", F.lit(1)),
                    superseded.withColumn("sessions", F.lit(-1)),
                ]
            )
            .withColumn(
                "window_start",
                F.window("session_start_at", self.window_length, self.window_step)[
                    "start"
                ],
            )
            .selectExpr(
                *self.key,
                "sessions",
                "if(crashed_flag, sessions, 0) as crashes",
                "true as changed"
            )
        )
        totals = (
            union_all([deltas, self.windows.read(batch_id)])
            .groupBy(*self.key)
            .agg(
                F.sum("sessions").alias("sessions"),
                F.sum("crashes").alias("crashes"),
                F.max("changed").alias("changed"),
            )
            .filter("changed")
        )
        updated_df = self.windows.upsert(
            batch_id,
            totals.withColumn("crash_rate", safe_divide("crashes", "sessions")),
        )
        sessions = F.col("sessions")
        is_alert = (sessions >= self.min_sessions) & (
            F.col("crashes") > sessions * self.settings.crash_rate_ceiling
        )
        self.table.write(batch_id, updated_df.filter(is_alert), deletes=updated_df)


class VisitsStream(StreamJob):
    """Maintains each player's visits. New sessions extend or merge visits, and superseded ones can split them.

    New sessions are merged only with stored visits within the inactivity gap, not with earlier sessions.
    A visit is rebuilt from its sessions only if one of them is superseded. Visits are partitioned by month,
    and the few that span a month boundary go in a dedicated partition that every batch reads.
    """

    columns = """
        player_id string, visit_start_at timestamp_ntz, visit_end_at timestamp_ntz, sessions bigint,
        titles array<string>"""
    key = ("player_id", "visit_start_at")

    across_months = -1

    def part(self) -> Column:
        start_month = month_partition_id("visit_start_at")
        end_month = month_partition_id("visit_end_at")
        return F.when(start_month == end_month, start_month).otherwise(
            self.across_months
        )

    @cached_property
    def sessions(self) -> SessionLog:
        return SessionLog(
            self, "player_id string, title_id string, duration_seconds bigint"
        )

    def source(self, feeds: FeedReader) -> DataFrame:
        return self.sessions.source(feeds)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        upserted, superseded = self.sessions.record(batch, batch_id)
        new_visits = single_session_visits(upserted, self.settings)
        with cached(self._touched(new_visits, superseded, batch_id)) as affected_visits:
            stale_visits = affected_visits.filter("dissolved").withColumnRenamed(
                "player_id", "visitor"
            )
            months = get_affected_partitions(
                stale_visits,
                month_partition_id("visit_start_at"),
                month_partition_id("visit_end_at"),
            )
            is_in_visit = F.expr(
                "player_id = visitor and session_start_at between visit_start_at and visit_end_at"
            )
            remaining_sessions = (
                self.sessions.standing(batch_id - 1, months)
                .join(stale_visits, is_in_visit, "left_semi")
                .join(superseded, "session_id", "left_anti")
            )
            valid_visits = affected_visits.filter("not dissolved").drop("dissolved")
            unmerged = union_all(
                [
                    valid_visits,
                    new_visits,
                    single_session_visits(remaining_sessions, self.settings),
                ]
            )
            self.table.write(batch_id, merge_visits(unmerged), deletes=affected_visits)

    def _touched(
        self, new_visits: DataFrame, superseded: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return stored visits that are within the inactivity gap of a new visit or contain a superseded session.

        The latter are flagged as ``dissolved``. The join key is player and day, to reduce skew from busy accounts.
        """
        merge_ranges = new_visits.select(
            "player_id",
            add_seconds("visit_start_at", -VISIT_GAP_SECONDS).alias("since"),
            add_seconds("visit_end_at", VISIT_GAP_SECONDS).alias("until"),
            F.lit(False).alias("dissolves"),
        )
        retractions = superseded.select(
            "player_id", "session_start_at", "session_start_at", F.lit(True)
        )
        changes = _explode_by_day(merge_ranges.union(retractions), "since", "until")
        days = get_affected_partitions(changes, F.col("day"))
        stored_visits = self.table.read(
            batch_id, {day // _DAYS_PER_MONTH for day in days} | {self.across_months}
        )
        return (
            _explode_by_day(stored_visits, "visit_start_at", "visit_end_at")
            .filter(F.col("day").isin(sorted(days)))
            .join(changes, ["player_id", "day"])
            .filter("visit_end_at >= since and visit_start_at <= until")
            .groupBy(*stored_visits.columns)
            .agg(F.max("dissolves").alias("dissolved"))
        )

    def result(self) -> DataFrame:
        return summarize_visits(self.table.read())


def _explode_by_day(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Emit one row per ``day`` index from ``start_col`` to ``end_col`` inclusive, treating every month as 31 days."""
    time_cols = {"first_day": start_col, "last_day": end_col}
    bounds = {
        name: month_partition_id(ts) * _DAYS_PER_MONTH + F.dayofmonth(ts) - 1
        for name, ts in time_cols.items()
    }
    return (
        df.withColumns(bounds)
        .withColumn("day", F.explode(F.sequence(*bounds)))
        .drop(*bounds)
    )
