"""Streaming jobs on the transaction feed: daily revenue, payer segments and in-session purchases."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.analyses.purchases import purchases_within_sessions
from playledger.functions.dates import add_seconds
from playledger.functions.numbers import total, sum_where
from playledger.functions.revenue import is_payment, is_transaction_type, payer_segment
from playledger.operators.joins import join_lookup, union_all
from playledger.operators.sizing import estimate_partition_count
from playledger.operators.windows import with_running_aggregates
from playledger.sources.changelog import (
    ChangeLog,
    month_partition_id,
    get_affected_partitions,
)
from playledger.streaming.deliveries import SessionLog
from playledger.streaming.job import FeedReader, StreamJob, cached
from playledger.vocabulary import LIVE_SERVICE_TYPES
from playledger.warehouse.cleaning import clean_transactions
from playledger.warehouse.facts import transaction_facts


class DailyRevenueStream(StreamJob):
    """Maintains revenue and exact payer counts per day, title and revenue stream. Late rows update their own date.

    Streaming aggregations do not support distinct counts, so payers are deduplicated per grouping key, then counted.
    """

    columns = """
        transaction_date date, title_id string, revenue_stream_group string, transactions bigint,
        net_revenue_usd decimal(22,2), studio_net_revenue_usd decimal(22,2), paying_players bigint"""
    key = ("transaction_date", "title_id", "revenue_stream_group")

    def source(self, feeds: FeedReader) -> DataFrame:
        transactions = transaction_facts(
            clean_transactions(feeds("raw_transactions"), self.settings)
        )
        amounts = transactions.select(
            *self.key, "transaction_id", "net_amount_usd", "studio_net_revenue_usd"
        )
        distinct_payers = (
            transactions.filter(is_payment())
            .select(*self.key, "player_id")
            .dropDuplicates()
        )
        return (
            union_all([amounts, distinct_payers])
            .groupBy(*self.key)
            .agg(
                F.count("transaction_id").alias("transactions"),
                total("net_amount_usd").alias("net_revenue_usd"),
                total("studio_net_revenue_usd").alias("studio_net_revenue_usd"),
                F.count("player_id").alias("paying_players"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch)


class PayerSegmentsStream(StreamJob):
    """Maintains each player's live-service spend, payer segment and the time they first became a whale.

    Totals are kept in the state store, so a batch never reads the output table. A batch cannot change a balance
    before a player's earliest new row, so balances are recomputed only from that timestamp, and only for players
    whose payments reach the whale threshold and who were not already whales before it. Spend is partitioned by
    month, so in-order rows only require reading their own partitions.
    """

    columns = """
        player_id string, live_service_net_usd decimal(22,2), payer_segment string,
        last_transaction_at timestamp_ntz, became_whale_at timestamp_ntz"""
    key = ("player_id",)

    @cached_property
    def spend(self) -> ChangeLog:
        columns = "player_id string, transaction_at timestamp_ntz, net_amount_usd decimal(12,2)"
        return self.change_log(
            "spend", columns, part=month_partition_id("transaction_at")
        )

    @cached_property
    def whales(self) -> ChangeLog:
        """Change log of the small set of players who have ever reached the whale threshold."""
        return self.change_log(
            "whales", "player_id string, became_whale_at timestamp_ntz", self.key
        )

    def source(self, feeds: FeedReader) -> DataFrame:
        """Return the union of new spend rows and the running totals of their players."""
        transactions = transaction_facts(
            clean_transactions(feeds("raw_transactions"), self.settings)
        )
        spend = self.spend.contract.select(
            transactions.filter("is_live_service_revenue")
        )
        totals = spend.groupBy("player_id").agg(
            total("net_amount_usd").alias("live_service_net_usd"),
            sum_where("net_amount_usd", is_payment()).alias("paid_usd"),
            F.max("transaction_at").alias("last_transaction_at"),
            F.count("*").alias("transactions"),
        )
        return union_all([spend, totals])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as batch:
            new_spend = self.spend.write(batch_id, batch.filter("transactions is null"))
            totals = batch.filter("transactions is not null").drop(
                "transaction_at", "net_amount_usd"
            )
            self._date_whales(totals, new_spend, batch_id)
            players = totals.withColumn(
                "payer_segment", payer_segment("live_service_net_usd", self.settings)
            )
            self.table.upsert(
                batch_id,
                players.join(self.whales.read(batch_id + 1), "player_id", "left"),
            )

    def _date_whales(
        self, totals: DataFrame, new_spend: DataFrame, batch_id: int
    ) -> None:
        """Insert, update or delete the ``became_whale_at`` timestamps affected by ``new_spend``."""
        candidates = (
            totals.filter(F.col("paid_usd") >= self.settings.whale_floor_usd)
            .join(
                new_spend.groupBy("player_id").agg(
                    F.min("transaction_at").alias("changed_since")
                ),
                "player_id",
            )
            .join(self.whales.read(batch_id), "player_id", "left")
            .filter("became_whale_at is null or became_whale_at >= changed_since")
        )
        with cached(
            candidates.repartition(estimate_partition_count(new_spend))
        ) as candidates:
            partitions = get_affected_partitions(
                candidates,
                month_partition_id("changed_since"),
                month_partition_id("last_transaction_at"),
            )
            whale_timestamps = self._first_whale_moments(
                self._since_change(
                    self.spend.read(batch_id + 1, partitions), candidates
                )
            )
            self.whales.write(
                batch_id,
                whale_timestamps,
                deletes=candidates.filter("became_whale_at is not null"),
            )

    def _since_change(self, spend: DataFrame, players: DataFrame) -> DataFrame:
        """Return each player's spend from ``changed_since`` onward, plus an opening balance row at that timestamp."""
        players = players.select("player_id", "changed_since", "live_service_net_usd")
        recent_spend = join_lookup(
            spend, players, "player_id", "inner", spread_by="transaction_at"
        )
        recent_spend = recent_spend.filter("transaction_at >= changed_since")
        prior_balance = (F.col("live_service_net_usd") - F.sum("net_amount_usd")).alias(
            "net_amount_usd"
        )
        opening_balances = (
            recent_spend.groupBy(*players.columns)
            .agg(prior_balance)
            .withColumnRenamed("changed_since", "transaction_at")
        )
        return self.spend.contract.select(union_all([recent_spend, opening_balances]))

    def _first_whale_moments(self, spend: DataFrame) -> DataFrame:
        """Return when each player's balance first reached the whale threshold, netting rows with the same timestamp."""
        net_by_timestamp = spend.groupBy("player_id", "transaction_at").agg(
            total("net_amount_usd").alias("net")
        )
        balances = with_running_aggregates(
            net_by_timestamp,
            ["player_id"],
            ["transaction_at"],
            sums={"before": F.col("net")},
        )
        whale_balances = balances.filter(
            F.col("before") + F.col("net") >= self.settings.whale_floor_usd
        )
        return whale_balances.groupBy("player_id").agg(
            F.min("transaction_at").alias("became_whale_at")
        )


class InSessionPurchasesStream(StreamJob):
    """Matches live-service purchases to the sessions they occurred in. Either side may arrive first.

    A stream-stream join cannot retract the matches of a superseded session record. Instead, both sides are stored
    in monthly partitions, and each batch joins the changes on one side to the affected partitions of the other.
    """

    columns = """
        transaction_id string, session_id string, player_id string, title_id string,
        seconds_into_session bigint, gross_amount_usd decimal(12,2), session_start_at timestamp_ntz"""
    key = ("transaction_id", "session_id")

    def part(self) -> Column:
        return month_partition_id("session_start_at")

    @cached_property
    def sessions(self) -> SessionLog:
        return SessionLog(
            self, "player_id string, title_id string, duration_seconds bigint"
        )

    @cached_property
    def purchases(self) -> ChangeLog:
        columns = """
            transaction_id string, player_id string, title_id string, transaction_at timestamp_ntz,
            gross_amount_usd decimal(12,2)"""
        return self.change_log(
            "purchases", columns, part=month_partition_id("transaction_at")
        )

    def source(self, feeds: FeedReader) -> DataFrame:
        purchases = clean_transactions(feeds("raw_transactions"), self.settings).filter(
            is_transaction_type(*LIVE_SERVICE_TYPES)
        )
        return union_all(
            [self.sessions.source(feeds), self.purchases.contract.select(purchases)]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as batch:
            new_purchases = self.purchases.write(
                batch_id, batch.filter("transaction_id is not null")
            )
            new_sessions, superseded_sessions = self.sessions.record(
                batch.filter("session_id is not null"), batch_id
            )

        max_session_seconds = self.settings.max_session_seconds
        purchase_partitions = get_affected_partitions(
            new_sessions,
            self.sessions.part,
            month_partition_id(add_seconds("session_start_at", max_session_seconds)),
        )
        session_partitions = get_affected_partitions(
            new_purchases,
            month_partition_id(add_seconds("transaction_at", -max_session_seconds)),
            self.purchases.part,
        )
        new_matches = [
            purchases_within_sessions(
                self.purchases.read(batch_id, purchase_partitions),
                new_sessions,
                self.settings,
            ),
            purchases_within_sessions(
                new_purchases,
                self.sessions.standing(batch_id, session_partitions),
                self.settings,
            ),
        ]
        existing_matches = self.table.read(
            batch_id, get_affected_partitions(superseded_sessions, self.part())
        )
        self.table.write(
            batch_id,
            union_all(new_matches),
            deletes=existing_matches.join(
                superseded_sessions, "session_id", "left_semi"
            ),
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("session_start_at")
