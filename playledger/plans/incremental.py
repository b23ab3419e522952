"""Incremental updates to the session facts and their monthly summary."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.joins import prefilter_lookup
from playledger.operators.sizing import materialize_if_large
from playledger.plans.studio import Studio
from playledger.sources.changelog import (
    ChangeLog,
    month_partition_id,
    get_affected_partitions,
)
from playledger.sources.seen_ids import SeenIdStore
from playledger.warehouse import facts
from playledger.warehouse.cleaning import clean_sessions
from playledger.warehouse.layouts import SESSION_FACTS
from playledger.warehouse.rollups import valid_minutes

PARTITION_KEYS = ["title_id", "session_month"]

SUMMARY_SCHEMA = """
    title_id string, session_month date, sessions_before bigint, sessions_added bigint,
    monthly_active_players bigint, valid_minutes decimal(22,2)"""


class SessionStore:
    """Session facts built incrementally from raw batches and enriched with ``studio``'s players and releases.

    Batches must arrive in extraction order: a previously seen session id is ignored, even if the earlier
    record was dropped because its player was unknown. For out-of-order data, use the session facts
    stream. The summary is written last and acts as the commit, so an interrupted merge is not visible
    to readers and is safe to retry.
    """

    def __init__(self, studio: Studio, folder: str) -> None:
        self.studio = studio
        self._seen = SeenIdStore(studio.spark, f"{folder}/seen_sessions", "session_id")
        facts_schema = f"{SESSION_FACTS.columns}, is_added boolean"
        self._facts = ChangeLog(
            studio.spark,
            f"{folder}/facts",
            facts_schema,
            part=month_partition_id("session_month"),
        )
        self._summary = ChangeLog(
            studio.spark, f"{folder}/summary", SUMMARY_SCHEMA, PARTITION_KEYS
        )

    def facts(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the committed session facts, optionally pruned to the partitions for ``months``."""
        partition_ids = (
            None
            if months is None
            else [month.year * 12 + month.month for month in months]
        )
        return self._facts.read(self._summary.next_batch(), partition_ids).drop(
            "is_added"
        )

    def summary(self) -> DataFrame:
        """Return initial and incremental session counts, active players and valid minutes per title and month."""
        return self._summary.read()

    def merge(self, batch_df: DataFrame) -> None:
        """Append the batch's new sessions, then recompute and upsert the affected summary rows.

        Reads only the affected month partitions and the seen-id files that may contain an id from the batch.
        """
        studio = self.studio
        batch_id = self._summary.next_batch()
        new_ids_df = self._seen.add(batch_id, batch_df)
        if new_ids_df.isEmpty():
            return
        new_sessions_df = clean_sessions(batch_df)
        if batch_id > 0:
            new_sessions_df = new_sessions_df.join(
                new_ids_df, "session_id", "left_semi"
            )
        players_df = prefilter_lookup(
            studio.players.select("player_id", "registered_at"), batch_df, "player_id"
        )
        enriched_df = facts.enrich_sessions(
            new_sessions_df, players_df, studio.settings, deliveries=batch_df
        )
        facts_df = facts.session_facts(enriched_df, studio.releases, studio.settings)
        appended_df = self._facts.write(
            batch_id, facts_df.withColumn("is_added", F.lit(batch_id > 0))
        )

        affected_keys_df = materialize_if_large(
            appended_df.select(PARTITION_KEYS).distinct(), "cells"
        )
        affected_df = self._facts.read(
            batch_id + 1, get_affected_partitions(affected_keys_df, self._facts.part)
        ).join(affected_keys_df, PARTITION_KEYS, "left_semi")
        summary_df = affected_df.groupBy(PARTITION_KEYS).agg(
            F.count_if(~F.col("is_added")).alias("sessions_before"),
            F.count_if("is_added").alias("sessions_added"),
            F.count_distinct("player_id").alias("monthly_active_players"),
            valid_minutes().alias("valid_minutes"),
        )
        self._summary.upsert(batch_id, summary_df)
