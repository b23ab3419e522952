"""Acquisition cost, retention and monetization by marketing channel and campaign."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.dates import (
    SECONDS_PER_WEEK,
    days_between,
    elapsed_periods,
    month_start,
    month_offset,
)
from playledger.functions.numbers import (
    MONEY_TOTAL_TYPE,
    zero_if_null,
    safe_divide,
    rounded_ratio,
    total,
)
from playledger.functions.revenue import is_payment
from playledger.operators.joins import join_aggregates, union_all
from playledger.operators.subtotals import with_subtotals
from playledger.settings import DEFAULTS, Settings
from playledger.warehouse.facts import with_registration_time
from playledger.warehouse.reports import build_weekly_activity_flags

KEY_RETENTION_WEEKS = (1, 2, 4)


def retention_by_channel(
    cohort_retention: DataFrame, weeks: Sequence[int] = KEY_RETENTION_WEEKS
) -> DataFrame:
    """Compute retention per channel across observable cohorts, weighted by cohort size."""
    return (
        cohort_retention.filter(
            F.col("is_observable") & F.col("week_offset").isin(*weeks)
        )
        .groupBy("acquisition_channel", "week_offset")
        .agg(
            F.sum("retained_players").alias("retained_players"),
            F.sum("cohort_size").alias("cohort_players"),
        )
        .withColumn(
            "retention_rate",
            rounded_ratio("retained_players", "cohort_players", 3, precision=4),
        )
        .orderBy("acquisition_channel", "week_offset")
    )


def elapsed_week_retention(
    players: DataFrame, sessions: DataFrame, weeks: Sequence[int] = KEY_RETENTION_WEEKS
) -> DataFrame:
    """Compute the percentage of all accounts retained in the given weeks, per channel and overall.

    Weeks are 168-hour periods from the registration timestamp, whereas the retention report
    uses calendar days.
    """
    sessions = with_registration_time(sessions, players, "session_id")
    activity_flags = build_weekly_activity_flags(
        sessions,
        elapsed_periods("registered_at", "session_start_at", SECONDS_PER_WEEK),
        weeks,
    )
    player_count = F.count("player_id")
    retention_pcts = {
        f"week{week}_pct": rounded_ratio(
            F.count_if(f"week_{week}") * 100, player_count, 1
        )
        for week in weeks
    }
    by_channel = with_subtotals(
        players.join(activity_flags, "player_id", "left"),
        ["acquisition_channel"],
        player_count.alias("players"),
        *(
            zero_if_null(pct).cast("decimal(4,1)").alias(name)
            for name, pct in retention_pcts.items()
        ),
    )
    return by_channel.selectExpr("depth = 0 as is_total", "* except (depth)")


def channel_acquisition_cost(marketing: DataFrame, players: DataFrame) -> DataFrame:
    """Compute funnel rates, cost per install and cost per registration by channel and month."""
    spend = marketing.withColumn("activity_month", month_start("week_start_date"))
    signups = players.select(
        F.col("acquisition_channel").alias("channel"),
        month_start("registered_at").alias("activity_month"),
        "registered_at",
    )
    return (
        union_all([spend, signups])
        .groupBy("channel", "activity_month")
        .agg(
            zero_if_null(total("spend_usd")).alias("spend_usd"),
            zero_if_null(F.sum("impressions")).alias("impressions"),
            zero_if_null(F.sum("clicks")).alias("ad_clicks"),
            zero_if_null(F.sum("installs")).alias("installs"),
            F.count("registered_at").alias("registrations"),
        )
        .withColumns(
            {
                "click_rate": safe_divide("ad_clicks", "impressions"),
                "install_rate": safe_divide("installs", "ad_clicks"),
                "cost_per_install": safe_divide("spend_usd", "installs"),
                "cost_per_registration": safe_divide("spend_usd", "registrations"),
            }
        )
    )


def campaign_roi(
    marketing: DataFrame,
    players: DataFrame,
    sessions: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    """Compare each campaign's spend with the week-4 retention and lifetime revenue of the players it acquired."""
    spend = marketing.groupBy("campaign_id").agg(total("spend_usd").alias("spend_usd"))
    revenue = transactions.groupBy("player_id").agg(
        total("net_amount_usd").alias("net"), F.max(is_payment()).alias("paid")
    )
    acquisition_stats = (
        players.selectExpr("player_id", "acquisition_campaign_id as campaign_id")
        .dropna()
        .join(
            build_weekly_activity_flags(
                sessions, F.col("week_offset_from_registration"), [4]
            ),
            "player_id",
            "left",
        )
        .join(revenue, "player_id", "left")
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("acquired_players"),
            F.count_if("week_4").alias("week4_players"),
            F.count_if("paid").alias("paying_players"),
            total("net").alias("net_revenue_usd"),
        )
    )
    campaigns = spend.join(acquisition_stats, "campaign_id", "left")
    return campaigns.withColumns(
        {name: zero_if_null(name) for name in campaigns.columns[1:]}
    ).withColumns(
        {
            "cost_per_player": safe_divide("spend_usd", "acquired_players"),
            "return_on_spend": safe_divide("net_revenue_usd", "spend_usd"),
        }
    )


def purchase_funnel(
    players: DataFrame, sessions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count players at each funnel step (registered, played, paid, paid again) by cohort and channel.

    Each step counts only players who also completed the previous steps.
    """
    players_with_sessions = (
        sessions.select("player_id").distinct().withColumn("has_played", F.lit(True))
    )
    payments = (
        transactions.filter(is_payment())
        .groupBy("player_id")
        .agg(
            F.count("*").alias("payments"),
            F.min("transaction_at").alias("first_paid_at"),
        )
    )
    is_converted = F.col("has_played") & (F.col("payments") > 0)
    return (
        players.join(players_with_sessions, "player_id", "left")
        .join(payments, "player_id", "left")
        .groupBy(
            month_start("registered_at").alias("registration_cohort_month"),
            "acquisition_channel",
        )
        .agg(
            F.count("*").alias("registered"),
            F.count("has_played").alias("played"),
            F.count_if(is_converted).alias("paid"),
            F.count_if(is_converted & (F.col("payments") > 1)).alias("paid_again"),
            F.avg(
                F.when(is_converted, days_between("registered_at", "first_paid_at"))
            ).alias("avg_days_to_first_payment"),
        )
    )


def cohort_lifetime_value(
    players: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute cumulative revenue and payers per cohort and channel for every month through the as-of month.

    Revenue dated before the cohort month is attributed to month offset 0.
    """
    as_of_month = F.lit(settings.as_of.replace(day=1))
    cohort_keys = ["registration_cohort_month", "acquisition_channel"]
    cohort_players = players.withColumn(
        cohort_keys[0], month_start("registered_at")
    ).filter(F.col(cohort_keys[0]) <= as_of_month)
    month_spine = (
        cohort_players.groupBy(*cohort_keys)
        .agg(F.count("*").alias("cohort_size"))
        .withColumn(
            "month_offset",
            F.explode(F.sequence(F.lit(0), month_offset(cohort_keys[0], as_of_month))),
        )
    )
    first_paid_month = F.min(F.when(F.col("paid"), F.col("transaction_month"))).over(
        Window.partitionBy("player_id")
    )
    revenue = (
        transactions.filter(F.col("transaction_month") <= as_of_month)
        .groupBy("player_id", "transaction_month")
        .agg(total("net_amount_usd").alias("net"), F.max(is_payment()).alias("paid"))
        .withColumn("converts", F.col("transaction_month") == first_paid_month)
        .join(cohort_players, "player_id")
        .groupBy(
            *cohort_keys,
            F.greatest(
                month_offset(cohort_keys[0], "transaction_month"), F.lit(0)
            ).alias("month_offset"),
        )
        .agg(total("net").alias("net"), F.count_if("converts").alias("new_payers"))
    )
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy("month_offset")
    cumulative_net = zero_if_null(F.sum("net").over(cumulative_window)).cast(
        MONEY_TOTAL_TYPE
    )
    return join_aggregates([*cohort_keys, "month_offset"], month_spine, revenue).select(
        *cohort_keys,
        "month_offset",
        "cohort_size",
        zero_if_null("net").alias("net_revenue_usd"),
        cumulative_net.alias("cumulative_net_usd"),
        safe_divide(cumulative_net, "cohort_size").alias("value_per_player"),
        zero_if_null(F.sum("new_payers").over(cumulative_window)).alias(
            "cumulative_payers"
        ),
    )
