"""Account status analyses: activity-based status, churn, transitions and forecasts."""

from datetime import datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.dates import (
    SECONDS_PER_DAY,
    days_between,
    elapsed_periods,
    timestamp_ntz_literal,
    month_start,
)
from playledger.functions.numbers import safe_divide, sum_where
from playledger.settings import DEFAULTS, Settings
from playledger.vocabulary import ACCOUNT_STATUSES

# Time of day (UTC) at which the account system runs its extracts.
EXTRACT_TIME = time(6)


def derive_account_status(
    players: DataFrame, sessions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive each account's last login and status from its sessions. Banned accounts stay banned."""
    last_sessions = sessions.groupBy("player_id").agg(
        F.max("session_start_at").alias("last_session_at")
    )
    last_login = F.coalesce("last_session_at", "registered_at")
    idle_days = elapsed_periods(
        last_login,
        timestamp_ntz_literal(datetime.combine(settings.as_of, EXTRACT_TIME)),
        SECONDS_PER_DAY,
    )
    status = (
        F.when(F.col("account_status") == "banned", "banned")
        .when(idle_days <= settings.churn_days, "active")
        .when(idle_days <= settings.dormant_days, "dormant")
        .otherwise("churned")
    )
    return players.join(last_sessions, "player_id", "left").select(
        "player_id",
        last_login.alias("derived_last_login_at"),
        idle_days.alias("idle_days"),
        F.col("account_status").alias("source_status"),
        status.alias("derived_status"),
    )


def churn_by_segment(player_dimension: DataFrame) -> DataFrame:
    """Aggregate churn, churned players' spend and account status mismatches by channel and payer segment."""
    is_churned = F.col("is_churned")
    return player_dimension.groupBy("acquisition_channel", "payer_segment").agg(
        F.count("*").alias("players"),
        F.count_if(is_churned).alias("churned_players"),
        F.count_if(F.col("last_session_at").isNull()).alias("never_played"),
        F.count_if(is_churned & (F.col("account_status") == "active")).alias(
            "churned_but_marked_active"
        ),
        safe_divide(F.count_if(is_churned), F.count("*")).alias("churn_rate"),
        sum_where("live_service_net_usd", is_churned).alias("churned_live_service_usd"),
    )


def status_transitions(status_history: DataFrame) -> DataFrame:
    """Count status transitions by month, with the average days spent in the previous status."""
    next_status = F.lead("account_status").over(
        Window.partitionBy("player_id").orderBy("valid_from")
    )
    return (
        status_history.withColumn("to_status", next_status)
        .dropna(subset="valid_to")
        .groupBy(
            month_start("valid_to").alias("transition_month"),
            F.col("account_status").alias("from_status"),
            "to_status",
        )
        .agg(
            F.count("*").alias("transitions"),
            F.avg(days_between("valid_from", "valid_to")).alias("avg_days_in_status"),
        )
    )


def status_forecast(extracts: DataFrame, steps: int = 12) -> DataFrame:
    """Forecast the status distribution of the latest extract's accounts over the next ``steps`` extracts.

    Uses a Markov chain with transition probabilities estimated from each account's consecutive
    extracts; a status with no observed outgoing transitions is absorbing. The extracts are aggregated
    into one small transition matrix, and the chain is iterated within a single SQL expression.
    """
    states = range(len(ACCOUNT_STATUSES))
    statuses = F.lit(list(ACCOUNT_STATUSES))
    transitions = (
        extracts.select(
            "player_id",
            "_loaded_at",
            (F.array_position(statuses, F.col("account_status")) - 1).alias("a"),
        )
        .withColumn(
            "b", F.lead("a").over(Window.partitionBy("player_id").orderBy("_loaded_at"))
        )
        .withColumn(
            "is_latest",
            F.col("_loaded_at") == extracts.agg(F.max("_loaded_at")).scalar(),
        )
    )
    counts = transitions.agg(
        F.array(
            *(F.expr(f"double(count_if(is_latest and a = {a}))") for a in states)
        ).alias("today"),
        *(
            F.expr(f"count_if(a = {a} and b = {b}) as moved_{a}_{b}")
            for a in states
            for b in states
        ),
        *(F.expr(f"count_if(a = {a} and b >= 0) as left_{a}") for a in states),
    )
    rate_sql = "coalesce(try_divide(moved_{a}_{b}, left_{a}), double({a} = {b}))"
    inflows = [
        " + ".join(
            f"element_at(path, -1)[{a}] * {rate_sql.format(a=a, b=b)}" for a in states
        )
        for b in states
    ]
    append_step_sql = f"path || array(array({', '.join(inflows)}))"
    forecast_sql = f"aggregate(array_repeat(0, {steps}), array(today), (path, step) -> {append_step_sql})"
    return (
        counts.selectExpr(f"posexplode({forecast_sql}) as (step, amounts)")
        .selectExpr(
            "bigint(step) as step_number",
            "posexplode(amounts) as (status, expected_accounts)",
        )
        .select(
            "step_number",
            statuses[F.col("status")].alias("account_status"),
            "expected_accounts",
        )
    )
