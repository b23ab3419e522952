"""Transaction-level analyses: first-purchase flags, reversal matching and session attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.dates import (
    SECONDS_PER_HOUR,
    add_seconds,
    month_start,
    seconds_between,
    time_bucket,
)
from playledger.functions.play import is_valid_session
from playledger.functions.revenue import is_reversal, is_transaction_type
from playledger.operators.joins import union_all
from playledger.operators.windows import first_per_key, with_running_aggregates
from playledger.settings import DEFAULTS, Settings
from playledger.vocabulary import IN_GAME_TYPES, SALE_TYPES


def flag_first_purchases(transactions: DataFrame) -> DataFrame:
    """Flag each player's earliest sale by storefront local time, keeping the storefront's flag as ``source_flag``."""
    sales = transactions.filter(is_transaction_type(*SALE_TYPES))
    first_sales = first_per_key(
        sales, ["player_id"], ["transaction_at_local", "transaction_id"]
    )
    # Join on transaction_id rather than player_id to avoid key skew.
    flagged = transactions.join(
        first_sales.selectExpr("transaction_id", "true as is_first"),
        "transaction_id",
        "left",
    )
    return flagged.selectExpr(
        "transaction_id",
        "player_id",
        "is_first is not null as is_first_purchase",
        "is_first_purchase as source_flag",
    )


def match_reversals_to_sales(transactions: DataFrame) -> DataFrame:
    """Match each reversal to the latest preceding sale with the same player, title, SKU and amount.

    ``is_repeat`` flags a reversal of a sale that has already been reversed. This holds if and only if
    the previous reversal for the same key occurred at or after the sale.
    """
    match_keys = ["player_id", "title_id", "sku_id", "gross_amount_usd"]
    is_reversal_row = F.col("reverses")
    event_time = F.col("transaction_at")
    reversals = with_running_aggregates(
        transactions.select(
            *match_keys, "transaction_id", event_time, is_reversal().alias("reverses")
        ),
        keys=match_keys,
        order=["transaction_at", "reverses", "transaction_id"],
        maxima={
            "sale": F.when(~is_reversal_row, F.struct(event_time, "transaction_id")),
            "reversed_at": F.when(is_reversal_row, event_time),
        },
        keep=is_reversal_row,
    )
    sold_at = F.col("sale.transaction_at")
    return reversals.select(
        F.col("transaction_id").alias("reversal_id"),
        F.col("sale.transaction_id").alias("sale_id"),
        month_start(sold_at).alias("sale_month"),
        seconds_between(sold_at, event_time).alias("seconds_to_reversal"),
        F.coalesce(F.col("reversed_at") >= sold_at, F.lit(False)).alias("is_repeat"),
    )


def attribute_purchases_to_sessions(
    transactions: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Attribute each in-game purchase to the player's latest session of that title, with no lookback limit.

    Purchases and sessions are unioned into one ordered timeline, which avoids joining each purchase
    to every earlier session.
    """
    keys = ["player_id", "title_id"]
    purchases = transactions.filter(is_transaction_type(*IN_GAME_TYPES)).selectExpr(
        *keys, "transaction_at as at", "true as is_purchase", "transaction_id as id"
    )
    session_exprs = (
        "session_start_at as at",
        "false as is_purchase",
        "session_id as id",
        "session_end_at",
    )
    is_session = ~F.col("is_purchase")
    attributed = with_running_aggregates(
        union_all([sessions.selectExpr(*keys, *session_exprs), purchases]),
        keys=keys,
        order=["at", "is_purchase", "id"],
        sums={"sessions_so_far": is_session.cast("int")},
        maxima={"session": F.when(is_session, F.struct("at", "id", "session_end_at"))},
        keep=F.col("is_purchase"),
    )
    return attributed.select(
        F.col("id").alias("transaction_id"),
        *keys,
        F.col("session.id").alias("session_id"),
        seconds_between("session.at", "at").alias("seconds_since_start"),
        "sessions_so_far",
        F.expr("coalesce(session.session_end_at > at, false) as is_during_session"),
    )


def purchases_within_sessions(
    purchases: DataFrame, sessions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each purchase to every valid session of the same player and title that was active at purchase time.

    The join key includes an hourly bucket to limit skew: even an always-active account is spread across
    many tasks, and each purchase is compared only with the sessions that overlap its hour.
    """
    start = F.col("session_start_at")
    purchased_at = F.col("transaction_at")
    end = add_seconds(start, F.col("duration_seconds"))
    hours = F.explode(
        F.sequence(
            time_bucket(start, SECONDS_PER_HOUR), time_bucket(end, SECONDS_PER_HOUR)
        )
    )
    return (
        purchases.withColumn("hour", time_bucket(purchased_at, SECONDS_PER_HOUR))
        .join(
            sessions.filter(is_valid_session(settings)).withColumn("hour", hours),
            ["player_id", "title_id", "hour"],
        )
        .filter((start <= purchased_at) & (purchased_at < end))
        .withColumn("seconds_into_session", seconds_between(start, purchased_at))
        .drop("hour")
    )
