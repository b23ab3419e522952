"""Raw feed schemas, and the functions that conform each delivery to them."""

import re
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from playledger.sources.conversions import lossless_cast_sql
from playledger.sources.folders import list_files
from playledger.sources.footers import (
    group_files_by_layout,
    read_files_with_layout,
    read_footers,
)

# Column names and types of each feed, in file order.
SCHEMAS = {
    "raw_platforms": "platform string, platform_family string, storefront_fee_rate decimal(4,3)",
    "raw_titles": """
        title_id string, title_name string, genre string, sub_genre string, monetization_model string,
        launch_date date, list_price_usd decimal(10,2), internal_team string, engine string,
        esrb_rating string, is_live_service boolean, sunset_date date, _loaded_at timestamp_ntz""",
    "raw_title_platforms": "title_id string, platform string, platform_launch_date date, store_page_url string",
    "raw_skus": """
        sku_id string, title_id string, sku_name string, sku_category string, price_usd decimal(10,2),
        is_active boolean, first_available_date date""",
    "raw_players": """
        player_id string, registered_at timestamp_ntz, country_code string, platform_registered_on string,
        acquisition_channel string, acquisition_campaign_id string, birth_year bigint, email string,
        marketing_opt_in boolean, account_status string, last_login_at timestamp_ntz, _loaded_at timestamp_ntz""",
    "raw_releases": """
        release_id string, title_id string, app_version string, released_at timestamp_ntz, release_type string,
        release_notes string, dev_days_estimated bigint, dev_days_actual bigint, qa_bug_count bigint,
        is_rollback boolean, _loaded_at timestamp_ntz""",
    "raw_play_sessions": """
        session_id string, player_id string, title_id string, platform string, session_start_at timestamp_ntz,
        session_end_at timestamp_ntz, duration_seconds bigint, device_model string, app_version string,
        country_code string, levels_completed bigint, crashed_flag boolean, network_type string,
        _loaded_at timestamp_ntz""",
    "raw_transactions": """
        transaction_id string, player_id string, title_id string, platform string, transaction_at timestamp_ntz,
        transaction_type string, sku_id string, gross_amount_usd decimal(12,2), platform_fee_usd decimal(12,2),
        currency_code string, local_amount decimal(14,2), payment_method string, is_first_purchase boolean,
        _loaded_at timestamp_ntz""",
    "raw_high_scores": """
        score_id string, player_id string, title_id string, leaderboard_id string, score_value decimal(38,0),
        submitted_at timestamp_ntz, is_verified boolean, flagged_for_cheating boolean, _loaded_at timestamp_ntz""",
    "raw_reviews": """
        review_id string, player_id string, title_id string, platform string, rating bigint,
        review_text_length bigint, reviewed_at timestamp_ntz, is_recommended boolean,
        playtime_at_review_hours decimal(6,1)""",
    "raw_marketing_spend": """
        campaign_id string, title_id string, channel string, week_start_date date, spend_usd decimal(12,2),
        impressions bigint, clicks bigint, installs bigint""",
    "raw_player_extracts": """
        player_id string, account_status string, last_login_at timestamp_ntz, _loaded_at timestamp_ntz""",
}

# The feeds that make up the warehouse. Historical player extracts are used only for the status history.
FEEDS = tuple(feed for feed in SCHEMAS if feed != "raw_player_extracts")


class NonconformingFeedError(ValueError):
    """Raised when a delivery cannot be conformed to its feed's declared schema."""


def get_declared_types(feed: str) -> dict[str, str]:
    return dict(re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", SCHEMAS[feed]))


def build_cast_expressions(df: DataFrame, feed: str) -> dict[str, str | None]:
    """Map each declared column to SQL that casts it to its declared type, or to None if the column is missing.

    Column names match case-insensitively. A lossy or invalid cast yields null, and timestamps with a time zone
    are converted to UTC.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    target_types = get_declared_types(feed).items()
    return {
        name: (
            lossless_cast_sql(name, source_types[name], dtype)
            if name in source_types
            else None
        )
        for name, dtype in target_types
    }


def conformed_columns(df: DataFrame, feed: str) -> list[str]:
    """Return the select expressions used by ``conform``."""
    cast_exprs = build_cast_expressions(df, feed)
    if missing := [name for name, sql in cast_exprs.items() if sql is None]:
        raise NonconformingFeedError(f"{feed} lacks the column {', '.join(missing)}")

    def build_strict_cast(name: str, sql: str) -> str:
        error_sql = f"raise_error('{feed} has a value in {name} that will not convert: ' || string({name}))"
        return (
            name
            if sql == name
            else f"if({name} is null, null, coalesce({sql}, {error_sql})) as {name}"
        )

    return [build_strict_cast(name, sql) for name, sql in cast_exprs.items()]


def conform(df: DataFrame, feed: str) -> DataFrame:
    """Select and cast ``df`` to exactly the feed's declared schema, without ever substituting nulls.

    A missing column raises immediately, and a value that cannot be cast fails the job that reads it. Both
    errors name the feed and the column.
    """
    select_exprs = conformed_columns(df, feed)
    return df if select_exprs == df.columns else df.selectExpr(*select_exprs)


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return read_files(spark, f"{folder}/{feed}.parquet", feed)


def read_files(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read and conform a Parquet file or a folder of Parquet files.

    Each file is read with its own schema before being conformed, so files may differ in column order and types.
    """
    files = list_files(spark, path).inputFiles()
    conformed_dfs = [
        conform(df, feed)
        for _, df in _read_deliveries_by_schema(spark, path, feed, files)
    ]
    return (
        reduce(DataFrame.union, conformed_dfs)
        if conformed_dfs
        else spark.read.schema(SCHEMAS[feed]).parquet(path)
    )


class FeedStream:
    """Streams the Parquet files that land in ``<folder>/<feed>.parquet``, exposing the conformed data as ``rows``.

    The stream has a fixed schema: that of the first file, or the declared schema if there are no files yet. Call
    ``check_new_files`` before writing each batch. Use ``sources.ingest`` to handle schema drift.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feed: str,
        files_per_batch: int | None = None,
    ) -> None:
        self._spark = spark
        self._path = f"{folder}/{feed}.parquet"
        self._feed = feed
        self._checked: set[str] = set()
        self._types: dict[str, str] = {}
        self.check_new_files()
        self._types = self._types or get_declared_types(feed)
        reader = spark.readStream.schema(self._schema())
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        self.rows = conform(reader.parquet(self._path), feed)

    def check_new_files(self) -> None:
        """Raise if any file added since the last call has a missing column or a type mismatch."""
        new_files = (
            set(list_files(self._spark, self._path).inputFiles()) - self._checked
        )
        for file, df in _read_deliveries_by_schema(
            self._spark, self._path, self._feed, new_files
        ):
            actual = {name.lower(): data_type for name, data_type in df.dtypes}
            self._types = self._types or {
                name: actual[name] for name in get_declared_types(self._feed)
            }
            for name, expected in self._types.items():
                if actual[name] != expected:
                    raise NonconformingFeedError(
                        f"{self._feed} has {name} as {actual[name]} in {file}, not as {expected}"
                    )
        self._checked.update(new_files)

    def _schema(self) -> str:
        return ", ".join(map(" ".join, self._types.items()))


def _read_deliveries_by_schema(
    spark: SparkSession, path: str, feed: str, files: Iterable[str]
) -> Iterator[tuple[str, DataFrame]]:
    """Group the ``files`` at ``path`` by schema, and yield each group's first file and DataFrame.

    Raises if a file is not Parquet or lacks a declared column.
    """
    for layout, group_files in group_files_by_layout(
        read_footers(spark, sorted(files))
    ).items():
        if layout is None:
            raise NonconformingFeedError(
                f"{feed} has a file that is not Parquet: {group_files[0]}"
            )
        df = read_files_with_layout(spark, layout, group_files, path)
        if missing := [
            name
            for name, sql in build_cast_expressions(df, feed).items()
            if sql is None
        ]:
            raise NonconformingFeedError(
                f"{feed} lacks the column {', '.join(missing)} in {group_files[0]}"
            )
        yield group_files[0], df
