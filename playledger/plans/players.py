"""Incremental updates to the player dimension, without reprocessing earlier batches."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playledger.concurrency import run_concurrently
from playledger.operators.sizing import estimate_partition_count
from playledger.plans.names import create_schema, register_version
from playledger.plans.studio import Studio
from playledger.sources.buckets import BucketSpec
from playledger.sources.feeds import conform
from playledger.sources.folders import Version, Versions
from playledger.sources.seen_ids import SeenIdStore
from playledger.warehouse import cleaning, dimensions, facts, rollups
from playledger.warehouse.layouts import PLAYER_DIMENSION

# Each table's name and description in the catalog.
CATALOG_TABLES = {
    "accounts": (
        "players_accounts",
        "Every account, cleaned and without its email address",
    ),
    "play": ("players_play", "Lifetime play of each player by title and storefront"),
    "spend": ("players_spend", "Lifetime spend of each player by revenue stream"),
    "dimension": (
        "players_dimension",
        "Every account with its play, value, payer tier and churn",
    ),
}


class PlayerStore:
    """The player dimension for ``studio``'s players and titles, with its underlying play and spend rollups.

    The ``accounts``, ``play``, ``spend`` and ``dimension`` tables are co-bucketed by ``player_id``, so a refresh
    shuffles only the new batch and the player feed; stored data is merged and joined without a shuffle. The first
    refresh fixes the number of ``buckets``, which by default is estimated from the size of the player feed.

    The rollups retain players missing from the feed, so their history is counted once a late account arrives.
    """

    def __init__(self, studio: Studio, folder: str, buckets: int | None = None) -> None:
        self.studio = studio
        self._first_buckets = buckets
        self._states = Versions(studio.spark, f"{folder}/states")
        # One empty marker version per catalog schema the tables are registered in, labelled with the schema name.
        self._schemas = Versions(studio.spark, f"{folder}/catalog_schemas")
        self._sessions = SeenIdStore(
            studio.spark, f"{folder}/seen_sessions", "session_id"
        )
        self._transactions = SeenIdStore(
            studio.spark, f"{folder}/seen_transactions", "transaction_id"
        )

    def table(self, name: str = "dimension") -> DataFrame:
        """Read a table as of the last completed refresh."""
        version = self._latest()
        return self._buckets(version).read(
            self.studio.spark, *self._stored(version, name)
        )

    def register(self, schema: str) -> list[str]:
        """Register the tables as views in ``schema`` and return their names. Later refreshes update the views.

        Any session can then join and group them by player in plain SQL, without a shuffle.
        """
        version = self._latest()
        create_schema(self.studio.spark, schema)
        self._point_names(schema, version)
        if schema not in self._registered():
            with self._schemas.publishing(schema):
                pass
        return [name for name, _ in CATALOG_TABLES.values()]

    def refresh(
        self, sessions_df: DataFrame, transactions_df: DataFrame, as_of: date
    ) -> DataFrame:
        """Merge a batch of raw sessions and transactions, and return the dimension as of a new analysis date.

        Batches must arrive in extraction order: ids seen in an earlier batch are ignored.
        All tables are published atomically, so an interrupted refresh is not visible to readers and is safe to retry.
        """
        studio = self.studio
        previous_version = self._states.latest()
        settings = replace(studio.settings, as_of=as_of)
        bucket_spec = self._buckets(previous_version)
        batch_id = previous_version.number + 1 if previous_version else 0

        def filter_new_records(
            batch_df: DataFrame, feed: str, seen_ids: SeenIdStore
        ) -> DataFrame:
            batch_df = conform(batch_df, feed)
            new_ids_df = seen_ids.add(batch_id, batch_df)
            return (
                batch_df.join(new_ids_df, seen_ids.key, "left_semi")
                if previous_version
                else batch_df
            )

        def merge_with_stored(
            name: str, delta_df: DataFrame, group_keys: tuple[str, ...]
        ) -> DataFrame:
            delta_df = bucket_spec.spread(delta_df.dropna(subset="player_id"))
            return (
                rollups.merge_totals(self.table(name).unionByName(delta_df), group_keys)
                if previous_version
                else delta_df
            )

        def build_play_totals() -> DataFrame:
            new_df = cleaning.clean_sessions(
                filter_new_records(sessions_df, "raw_play_sessions", self._sessions)
            )
            return merge_with_stored(
                "play",
                rollups.aggregate_play_totals(
                    facts.with_session_metrics(new_df, settings)
                ),
                rollups.PLAY_GROUP_KEYS,
            )

        def build_spend_totals() -> DataFrame:
            new_df = cleaning.clean_transactions(
                filter_new_records(
                    transactions_df, "raw_transactions", self._transactions
                ),
                settings,
            )
            return merge_with_stored(
                "spend",
                rollups.aggregate_spend_totals(facts.transaction_facts(new_df)),
                ("player_id",),
            )

        builders = {
            "accounts": lambda: bucket_spec.spread(
                studio.players.drop("email_address")
            ),
            "play": build_play_totals,
            "spend": build_spend_totals,
        }
        with self._states.publishing(f"as-of-{as_of}") as version:
            stored_tables = run_concurrently(
                studio.spark,
                lambda name: bucket_spec.write(
                    builders[name](), f"{version.path}/{name}"
                ),
                builders,
            )
            activity_df = rollups.aggregate_lifetime_play(stored_tables["play"])
            spend_df = rollups.with_payer_tier(stored_tables["spend"], settings)
            dimension_df = dimensions.player_dimension(
                stored_tables["accounts"],
                activity_df,
                spend_df,
                studio.titles,
                settings,
            )
            PLAYER_DIMENSION.check_columns(dimension_df)
            stored_tables["dimension"] = bucket_spec.write(
                dimension_df, f"{version.path}/dimension"
            )
            PLAYER_DIMENSION.check_key(stored_tables["dimension"])
            table_schemas = {
                name: ", ".join(map(" ".join, df.dtypes))
                for name, df in stored_tables.items()
            }
            self._states.annotate(
                version, {"buckets": bucket_spec.count, "columns": table_schemas}
            )
        for schema in filter(studio.spark.catalog.databaseExists, self._registered()):
            self._point_names(schema, version)
        return stored_tables["dimension"]

    def _latest(self) -> Version:
        if (version := self._states.latest()) is None:
            raise FileNotFoundError(
                f"no players have been published at {self._states.path}"
            )
        return version

    def _stored(self, version: Version, table_name: str) -> tuple[str, str]:
        """Return a table's path and DDL schema string in ``version``."""
        return (
            f"{version.path}/{table_name}",
            self._states.note(version)["columns"][table_name],
        )

    def _registered(self) -> set[str]:
        return {version.label for version in self._schemas.published()}

    def _point_names(self, schema: str, version: Version) -> None:
        spark = self.studio.spark
        bucket_spec = self._buckets(version)
        for table_name, (view_name, description) in CATALOG_TABLES.items():
            table_ddl = bucket_spec.definition(
                spark, *self._stored(version, table_name)
            )
            register_version(spark, schema, view_name, description, version, table_ddl)

    def _buckets(self, version: Version | None) -> BucketSpec:
        if version is not None:
            return BucketSpec("player_id", self._states.note(version)["buckets"])
        return BucketSpec(
            "player_id",
            self._first_buckets or estimate_partition_count(self.studio.players),
        )


def compute_audience_value(spark: SparkSession, schema: str) -> DataFrame:
    """Return players, sessions and those players' net revenue across all titles, by title and acquisition channel.

    Reads only the registered views. Only the partial aggregates of the result are shuffled.
    """
    return spark.sql(f"""
        select title_id, acquisition_channel, count(*) as players, count_if(is_payer) as payers,
               count_if(is_churned) as churned_players, sum(sessions) as sessions,
               cast(sum(lifetime_net_revenue_usd) as decimal(32,2)) as audience_net_revenue_usd
        from (select player_id, title_id, sum(sessions) as sessions from `{schema}`.players_play group by all)
        join `{schema}`.players_dimension using (player_id)
        group by all""")
