"""Lazily evaluated dependency graph of the studio's tables."""

from collections.abc import Callable, Mapping
from copy import copy
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from playledger.operators.sizing import materialize_if_large
from playledger.settings import Settings
from playledger.sources.csv_feeds import (
    resolve_latest_export,
    get_raw_table,
    read_csv_feed,
)
from playledger.sources.feeds import conform, read_feed
from playledger.sources.ingest import FeedStore
from playledger.warehouse import cleaning, dimensions, facts, reports, rollups


class Studio:
    """Exposes every cleaned feed, fact, dimension and report as a DataFrame attribute, planned on first access.

    ``read_raw`` loads a raw feed by name, and each feed is conformed to its declared schema. ``settings``
    defaults to the settings of the Spark session.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_raw: Callable[[str], DataFrame],
        settings: Settings | None = None,
    ) -> None:
        self.spark = spark
        self.raw = cache(lambda feed: conform(read_raw(feed), feed))
        self.settings = settings or Settings.of(spark)
        # Names of the attributes that are already materialized, so reading them costs only a scan.
        self._at_hand: frozenset[str] = frozenset()

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, folder: str, settings: Settings | None = None
    ) -> "Studio":
        return cls(spark, partial(read_feed, spark, folder), settings)

    @classmethod
    def from_csv(
        cls, spark: SparkSession, folder: str, settings: Settings | None = None
    ) -> "Studio":
        return cls(
            spark,
            partial(read_csv_feed, spark, resolve_latest_export(spark, folder)),
            settings,
        )

    @classmethod
    def from_loaded(
        cls, spark: SparkSession, folder: str, settings: Settings | None = None
    ) -> "Studio":
        """Create a studio from the raw tables that the CSV loader wrote to ``folder``."""
        return cls(
            spark, lambda feed: get_raw_table(spark, folder, feed).read(), settings
        )

    @classmethod
    def from_ingested(
        cls, spark: SparkSession, folder: str, settings: Settings | None = None
    ) -> "Studio":
        """Create a studio from the landing file records ingested into ``folder``."""
        return cls(spark, lambda feed: FeedStore(spark, folder, feed).rows(), settings)

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str, settings: Settings | None = None
    ) -> "Studio":
        """Create a studio from catalog tables named after the feeds."""
        return cls(spark, lambda feed: spark.table(f"{database}.{feed}"), settings)

    def reading(self, stored_tables: Mapping[str, DataFrame]) -> "Studio":
        """Return a new studio that reads ``stored_tables`` instead of recomputing them from the feeds."""
        studio = Studio(self.spark, self.raw, self.settings)
        if "session_facts" in stored_tables:
            stored_tables = {
                **stored_tables,
                "enriched_sessions": stored_tables["session_facts"],
            }
        vars(studio).update(stored_tables, _at_hand=frozenset(stored_tables))
        return studio

    def computing_once(self, name: str, *columns: str) -> "Studio":
        """Return a studio that materializes ``name`` (or just its ``columns``), if large, for downstream reuse."""
        if name in self._at_hand:
            return self
        df = getattr(self, name)
        return self.using(
            name, materialize_if_large(df.select(*columns) if columns else df, name)
        )

    def using(self, name: str, df: DataFrame) -> "Studio":
        """Return a copy of this studio with ``name`` overridden by ``df``."""
        studio = copy(self)
        studio._at_hand |= {name}
        setattr(studio, name, df)
        return studio

    def _of_known_players(
        self, rollup_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a per-player rollup to the sessions of known players.

        Unless the enriched sessions are already materialized, the aggregation runs before the join to players.
        """
        if "enriched_sessions" in self._at_hand:
            return rollup_fn(self.enriched_sessions)
        return rollup_fn(facts.with_session_metrics(self.sessions, self.settings)).join(
            self.players, "player_id", "left_semi"
        )

    @property
    def cleaned_feeds(self) -> dict[str, DataFrame]:
        """The cleaned DataFrame for each warehouse feed, keyed by raw feed name."""
        return {
            "raw_platforms": self.platforms,
            "raw_titles": self.titles,
            "raw_title_platforms": self.title_platforms,
            "raw_skus": self.skus,
            "raw_players": self.players,
            "raw_releases": self.releases,
            "raw_play_sessions": self.sessions,
            "raw_transactions": self.transactions,
            "raw_high_scores": self.scores,
            "raw_reviews": self.reviews,
            "raw_marketing_spend": self.marketing,
        }

    @cached_property
    def platforms(self) -> DataFrame:
        return cleaning.clean_platforms(self.raw("raw_platforms"), self.settings)

    @cached_property
    def titles(self) -> DataFrame:
        return cleaning.clean_titles(self.raw("raw_titles"))

    @cached_property
    def title_platforms(self) -> DataFrame:
        return cleaning.clean_title_platforms(self.raw("raw_title_platforms"))

    @cached_property
    def skus(self) -> DataFrame:
        return cleaning.clean_skus(self.raw("raw_skus"))

    @cached_property
    def players(self) -> DataFrame:
        return cleaning.clean_players(self.raw("raw_players"))

    @cached_property
    def releases(self) -> DataFrame:
        return cleaning.clean_releases(self.raw("raw_releases"))

    @cached_property
    def sessions(self) -> DataFrame:
        return cleaning.clean_sessions(self.raw("raw_play_sessions"))

    @cached_property
    def sessions_in_place(self) -> DataFrame:
        """Low-shuffle variant of ``sessions`` for full scans. First access eagerly runs duplicate detection."""
        return cleaning.clean_sessions_low_shuffle(self.raw("raw_play_sessions"))

    @cached_property
    def transactions(self) -> DataFrame:
        return cleaning.clean_transactions(self.raw("raw_transactions"), self.settings)

    @cached_property
    def scores(self) -> DataFrame:
        return cleaning.clean_scores(self.raw("raw_high_scores"))

    @cached_property
    def reviews(self) -> DataFrame:
        return cleaning.clean_reviews(self.raw("raw_reviews"))

    @cached_property
    def marketing(self) -> DataFrame:
        return cleaning.clean_marketing(self.raw("raw_marketing_spend"))

    @cached_property
    def enriched_sessions(self) -> DataFrame:
        """The session facts without the active release lookup, which most analyses don't need."""
        return facts.enrich_sessions(
            self.sessions, self.players, self.settings, self.raw("raw_play_sessions")
        )

    @cached_property
    def session_facts(self) -> DataFrame:
        return facts.session_facts(self.enriched_sessions, self.releases, self.settings)

    @cached_property
    def transaction_facts(self) -> DataFrame:
        return facts.transaction_facts(self.transactions)

    @cached_property
    def score_facts(self) -> DataFrame:
        return facts.score_facts(self.scores)

    @cached_property
    def release_facts(self) -> DataFrame:
        return facts.release_facts(self.releases, self.enriched_sessions, self.settings)

    @cached_property
    def monthly_play(self) -> DataFrame:
        return self._of_known_players(
            partial(rollups.monthly_play, settings=self.settings)
        )

    @cached_property
    def player_activity(self) -> DataFrame:
        return self._of_known_players(rollups.player_activity)

    @cached_property
    def player_spend(self) -> DataFrame:
        return rollups.player_spend(self.transaction_facts, self.settings)

    @cached_property
    def players_with_spend(self) -> DataFrame:
        """The player dimension's spend columns, computed without scanning the sessions."""
        return dimensions.players_with_spend(self.players, self.player_spend)

    @cached_property
    def title_activity(self) -> DataFrame:
        return rollups.title_activity(self.monthly_play, self.reviews, self.settings)

    @cached_property
    def calendar_dimension(self) -> DataFrame:
        return dimensions.calendar_dimension(self.spark, self.settings)

    @cached_property
    def platform_dimension(self) -> DataFrame:
        return dimensions.platform_dimension(self.platforms)

    @cached_property
    def sku_dimension(self) -> DataFrame:
        return dimensions.sku_dimension(self.skus, self.titles)

    @cached_property
    def title_dimension(self) -> DataFrame:
        return dimensions.title_dimension(
            self.titles, self.title_activity, self.title_platforms, self.settings
        )

    @cached_property
    def player_dimension(self) -> DataFrame:
        return dimensions.player_dimension(
            self.players,
            self.player_activity,
            self.player_spend,
            self.titles,
            self.settings,
        )

    @cached_property
    def title_performance(self) -> DataFrame:
        return reports.title_performance(
            self.title_dimension,
            self.monthly_play,
            self.transaction_facts,
            self.reviews,
            self.settings,
        )

    @cached_property
    def studio_kpis(self) -> DataFrame:
        return reports.studio_kpis(
            self.title_dimension,
            self.players,
            self.monthly_play,
            self.transaction_facts,
            self.marketing,
            self.settings,
        )

    @cached_property
    def monetization(self) -> DataFrame:
        return reports.monetization(
            self.transaction_facts, self.skus, self.titles, self.monthly_play
        )

    @cached_property
    def release_health(self) -> DataFrame:
        revenue_df = reports.aggregate_release_window_revenue(
            self.releases, self.transaction_facts, self.settings
        )
        return reports.release_health(
            self.release_facts, self.title_dimension, revenue_df, self.settings
        )

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return reports.cohort_retention(
            self.players, self.enriched_sessions, self.settings
        )

    @cached_property
    def leaderboard_standings(self) -> DataFrame:
        return reports.leaderboard_standings(self.scores)
