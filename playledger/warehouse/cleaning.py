"""Cleaning transformations, one per raw feed. None use joins, and only session deduplication drops rows.

``build_cleaned_columns`` is the single source of truth for the cleaning rules. Jobs select its columns, and the
persistent catalog views use the same expressions rendered as SQL.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.columns import quote_identifier
from playledger.functions.dates import local_to_utc
from playledger.functions.text import (
    blank_to_null,
    normalize_channel,
    normalize_country,
    normalize_email,
)
from playledger.operators.repeats import deduplicate
from playledger.operators.windows import first_per_key
from playledger.settings import DEFAULTS, Settings

# When a session has duplicate records, the first in this sort order is kept.
DEDUP_ORDER_COLUMNS = ("loaded_at", "session_start_at")

_COLUMN_RENAMES = {
    "platform": "platform_id",
    "_loaded_at": "loaded_at",
    "platform_registered_on": "platform_registered_on_id",
}
# These feeds output only the listed columns. All other feeds keep every input column.
_OUTPUT_COLUMNS_BY_FEED = {
    "raw_players": """
        player_id registered_at platform_registered_on_id birth_year marketing_opt_in account_status last_login_at
        loaded_at country_code acquisition_channel acquisition_campaign_id email_address""".split(),
    "raw_transactions": """
        transaction_id player_id title_id transaction_type currency_code payment_method platform_id
        transaction_at_local gross_amount_usd platform_fee_usd local_amount is_first_purchase loaded_at
        transaction_at gross_amount_usd_signed sku_id""".split(),
}


def build_cleaned_columns(
    feed: str, raw_column_names: Iterable[str], settings: Settings = DEFAULTS
) -> dict[str, Column]:
    """Map each output column name of a cleaned feed to its expression over the raw columns."""
    columns = {
        _COLUMN_RENAMES.get(name, name): F.col(quote_identifier(name))
        for name in raw_column_names
    } | _changes(feed, settings)
    return {name: columns[name] for name in _OUTPUT_COLUMNS_BY_FEED.get(feed, columns)}


def _changes(feed: str, settings: Settings) -> dict[str, Column]:
    match feed:
        case "raw_platforms":
            return {"additional_fee": F.lit(settings.revision).cast("decimal(9,0)")}
        case "raw_titles":
            return {
                name: F.trim(name)
                for name in (
                    "title_name",
                    "genre",
                    "sub_genre",
                    "internal_team",
                    "engine",
                )
            }
        case "raw_skus":
            return {"sku_name": F.trim("sku_name")}
        case "raw_releases":
            return {"release_notes": F.trim("release_notes")}
        case "raw_marketing_spend":
            return {"channel": normalize_channel("channel")}
        case "raw_play_sessions":
            return {"country_code": normalize_country("country_code")}
        case "raw_players":
            return {
                "country_code": normalize_country("country_code"),
                "acquisition_channel": normalize_channel("acquisition_channel"),
                "acquisition_campaign_id": blank_to_null("acquisition_campaign_id"),
                "email_address": normalize_email("email"),
            }
        case "raw_transactions":
            return {
                "transaction_at_local": F.col("transaction_at"),
                "transaction_at": local_to_utc(
                    "transaction_at", settings.transaction_zone
                ),
                "gross_amount_usd_signed": F.negative("gross_amount_usd"),
                "sku_id": blank_to_null("sku_id"),
            }
    return {}


def _clean_feed(
    raw_df: DataFrame, feed: str, settings: Settings = DEFAULTS
) -> DataFrame:
    return raw_df.select(
        [
            column.alias(name)
            for name, column in build_cleaned_columns(
                feed, raw_df.columns, settings
            ).items()
        ]
    )


def clean_platforms(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean storefronts and add ``additional_fee``, which is the build's revision marker, not a monetary amount."""
    return _clean_feed(raw_df, "raw_platforms", settings)


def clean_titles(raw_df: DataFrame) -> DataFrame:
    return _clean_feed(raw_df, "raw_titles")


def clean_title_platforms(raw_df: DataFrame) -> DataFrame:
    return _clean_feed(raw_df, "raw_title_platforms")


def clean_skus(raw_df: DataFrame) -> DataFrame:
    return _clean_feed(raw_df, "raw_skus")


def clean_releases(raw_df: DataFrame) -> DataFrame:
    return _clean_feed(raw_df, "raw_releases")


def clean_scores(raw_df: DataFrame) -> DataFrame:
    return _clean_feed(raw_df, "raw_high_scores")


def clean_reviews(raw_df: DataFrame) -> DataFrame:
    return _clean_feed(raw_df, "raw_reviews")


def clean_marketing(raw_df: DataFrame) -> DataFrame:
    return _clean_feed(raw_df, "raw_marketing_spend")


def clean_players(raw_df: DataFrame) -> DataFrame:
    """Normalize the country, channel, campaign and email of each player account."""
    return _clean_feed(raw_df, "raw_players")


def clean_deliveries(raw_df: DataFrame) -> DataFrame:
    """Clean the session feed without deduplicating it, moving the normalized country to the last column."""
    cleaned_df = _clean_feed(raw_df, "raw_play_sessions")
    return cleaned_df.select(
        *(
            quote_identifier(name)
            for name in cleaned_df.columns
            if name != "country_code"
        ),
        "country_code",
    )


def clean_sessions(raw_df: DataFrame) -> DataFrame:
    """Clean and deduplicate sessions, keeping the earliest-loaded record even if a later one is more complete."""
    return first_per_key(clean_deliveries(raw_df), ["session_id"], DEDUP_ORDER_COLUMNS)


def clean_sessions_low_shuffle(raw_df: DataFrame) -> DataFrame:
    """Return the same rows as ``clean_sessions``, finding duplicate IDs eagerly so unique rows avoid a shuffle."""
    return deduplicate(clean_deliveries(raw_df), ["session_id"], DEDUP_ORDER_COLUMNS)


def clean_transactions(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean transactions and convert their timestamps to UTC, keeping the storefront's local time for auditing.

    ``gross_amount_usd_signed`` is the negated gross amount of every row, regardless of transaction type.
    For revenue, use ``net_amount_usd`` in the transaction facts.
    """
    return _clean_feed(raw_df, "raw_transactions", settings)
