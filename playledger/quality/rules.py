"""Business rule checks. Each rule returns its violations, so an empty result is a pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.dates import date_of, month_start, seconds_between
from playledger.functions.numbers import total, sum_where
from playledger.functions.revenue import is_reversal
from playledger.warehouse.facts import with_registration_time


def sessions_before_registration(sessions: DataFrame, players: DataFrame) -> DataFrame:
    """Return sessions that start before their player registered."""
    violations = with_registration_time(sessions, players, "session_id").filter(
        "session_start_at < registered_at"
    )
    return violations.select(
        "session_id", "player_id", "session_start_at", "registered_at"
    )


def sessions_before_launch(
    sessions: DataFrame, title_platforms: DataFrame
) -> DataFrame:
    """Return sessions dated before the title launched on that storefront. Unmatched title/platform pairs pass."""
    return (
        sessions.join(title_platforms, ["title_id", "platform_id"])
        .filter(date_of("session_start_at") < F.col("platform_launch_date"))
        .select(
            "session_id",
            "title_id",
            "platform_id",
            "session_start_at",
            "platform_launch_date",
        )
    )


def sessions_on_unshipped_platforms(
    sessions: DataFrame, title_platforms: DataFrame
) -> DataFrame:
    """Return sessions on a storefront where the title was never released."""
    unmatched_df = sessions.join(
        title_platforms, ["title_id", "platform_id"], "left_anti"
    )
    return unmatched_df.select(
        "session_id", "player_id", "title_id", "platform_id", "session_start_at"
    )


def titles_with_refunds_exceeding_sales(transactions: DataFrame) -> DataFrame:
    """Return titles whose refunds and chargebacks exceed their lifetime gross sales."""
    totals = transactions.groupBy("title_id").agg(
        sum_where("gross_amount_usd", ~is_reversal()).alias("gross_sold"),
        sum_where("gross_amount_usd", is_reversal()).alias("gross_refunded"),
    )
    return totals.filter("gross_refunded > gross_sold")


def months_with_negative_net_revenue(transactions: DataFrame) -> DataFrame:
    """Return months whose net revenue, before storefront fees, is negative."""
    totals = transactions.groupBy("transaction_month").agg(
        total("net_amount_usd").alias("net_revenue_usd")
    )
    return totals.filter("net_revenue_usd < 0")


_NOT_CONVERTED = "transaction_at <= transaction_at_local"


def unconverted_transactions(transactions: DataFrame) -> DataFrame:
    """Return transactions whose UTC time is not later than their local time. Assumes a time zone behind UTC."""
    return transactions.filter(_NOT_CONVERTED).select(
        "transaction_id", "transaction_at_local", "transaction_at"
    )


def summarize_utc_shifts(transactions: DataFrame) -> DataFrame:
    """Count transactions by local month and local-to-UTC shift, including those moved to another day or month."""
    local_ts = F.col("transaction_at_local")
    shift_minutes = (seconds_between(local_ts, "transaction_at") / 60).cast("bigint")
    return transactions.groupBy(
        month_start(local_ts).alias("local_month"), shift_minutes.alias("shift_minutes")
    ).agg(
        F.count("*").alias("transactions"),
        F.count_if(F.col("transaction_date") != date_of(local_ts)).alias("moved_day"),
        F.count_if(F.col("transaction_month") != month_start(local_ts)).alias(
            "moved_month"
        ),
        F.count_if(F.expr(_NOT_CONVERTED)).alias("violations"),
    )
