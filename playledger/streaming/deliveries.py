"""Streaming deduplication of session deliveries that can arrive out of order."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.dates import month_start
from playledger.operators.joins import union_all
from playledger.sources.changelog import month_partition_id, get_affected_partitions
from playledger.sources.tables import Contract
from playledger.streaming.job import FeedReader, StreamJob, cached
from playledger.warehouse.cleaning import DEDUP_ORDER_COLUMNS, clean_deliveries


def track_session_state(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return an update-mode stream of each batch's deliveries and the deduplication state of their sessions.

    The ``delivery`` struct carries ``columns`` (all by default). The ``state`` struct omits the payload and holds
    only the sort key of the top-ranked delivery so far, the delivery count and the distinct session start months.
    """
    deliveries = clean_deliveries(raw_df)
    payload_cols = (
        columns or deliveries.drop("session_id", *DEDUP_ORDER_COLUMNS).columns
    )
    state = F.struct(
        F.min(F.struct(*DEDUP_ORDER_COLUMNS)).alias("best"),
        F.count("*").alias("deliveries"),
        F.collect_set(month_start("session_start_at")).alias("months"),
    )
    payload_df = deliveries.select(
        "session_id", F.struct(*DEDUP_ORDER_COLUMNS, *payload_cols).alias("delivery")
    )
    return union_all(
        [payload_df, deliveries.groupBy("session_id").agg(state.alias("state"))]
    )


def get_deliveries_to_upsert(batch: DataFrame) -> DataFrame:
    """Return the deliveries in a batch that now rank first for their session.

    ``earlier_months`` lists the month partitions that may hold the superseded delivery, and is null for sessions
    not seen in an earlier batch. An exact duplicate of the current delivery also replaces it.
    """
    sessions = batch.groupBy("session_id").agg(
        F.min("delivery").alias("delivery"),
        F.count("delivery").alias("arrived"),
        F.max("state").alias("state"),
    )
    is_top_ranked = " and ".join(
        f"delivery.{name} <=> state.best.{name}" for name in DEDUP_ORDER_COLUMNS
    )
    earlier_months = (
        "if(state.deliveries > arrived, state.months, null) as earlier_months"
    )
    return sessions.filter(is_top_ranked).selectExpr(
        "session_id", "delivery.*", earlier_months
    )


def get_replaced_session_keys(upserts: DataFrame) -> DataFrame:
    """Return delete keys for the sessions that ``upserts`` replace, one per month partition that may hold them."""
    return upserts.select(
        "session_id", F.explode("earlier_months").alias("session_start_at")
    )


class SessionLog:
    """Stores each session's current delivery, partitioned by month, for jobs that must retract superseded ones.

    Only the session ID, the start time and ``columns`` (a DDL schema string) are stored.
    """

    def __init__(self, job: StreamJob, columns: str) -> None:
        self._payload = Contract(columns).schema.names
        schema = f"session_id string, session_start_at timestamp_ntz, {columns}"
        self.part = month_partition_id("session_start_at")
        self._standing = job.change_log("sessions", schema, ["session_id"], self.part)
        self._displaced = job.change_log("displaced_sessions", schema)

    def source(self, feeds: FeedReader) -> DataFrame:
        return track_session_state(feeds("raw_play_sessions"), *self._payload)

    def record(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Upsert a micro-batch from ``source``, and return the upserted deliveries and the ones they supersede.

        Stored sessions are scanned only if the batch replaces any, and only in the affected month partitions.
        Otherwise the second DataFrame is an empty relation that Spark optimizes away.
        """
        with cached(get_deliveries_to_upsert(batch)) as upserts:
            replaced_keys = get_replaced_session_keys(upserts)
            upserted = self._standing.write(batch_id, upserts, deletes=replaced_keys)
            if batch_id == 0 or not (
                months := get_affected_partitions(replaced_keys, self.part)
            ):
                return upserted, upserted.limit(0)
            superseded = self._standing.read(batch_id, months).join(
                replaced_keys, "session_id", "left_semi"
            )
            return upserted, self._displaced.write(batch_id, superseded)

    def standing(self, batch_id: int, months: Collection[int]) -> DataFrame:
        """Return the sessions in the given month partitions as of the end of batch ``batch_id``."""
        return self._standing.read(batch_id + 1, months)
