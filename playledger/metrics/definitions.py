"""Metric definitions, written as SQL expressions over fact table columns."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from playledger.functions.numbers import MONEY_TOTAL_TYPE, safe_divide

SESSIONS = "session_facts"
TRANSACTIONS = "transaction_facts"

DATE_COLUMNS = {SESSIONS: "session_date", TRANSACTIONS: "transaction_date"}


@dataclass(frozen=True)
class Sum:
    """A sum or count over a fact table's rows. Additive across groups."""

    fact: str
    aggregate: str
    data_type: str = MONEY_TOTAL_TYPE


@dataclass(frozen=True)
class DistinctPlayers:
    """A distinct count of players with a row matching ``condition``. Not additive across groups."""

    fact: str
    condition: str = "true"


@dataclass(frozen=True)
class Ratio:
    """A ratio of two metrics, computed after aggregation. They may come from different fact tables."""

    numerator: str
    denominator: str


METRICS: dict[str, Sum | DistinctPlayers | Ratio] = {
    # Despite its name, this counts players at the requested grain.
    "monthly_active_players": DistinctPlayers(SESSIONS),
    "cohort_players": DistinctPlayers(SESSIONS),
    "week4_returned_players": DistinctPlayers(
        SESSIONS, "week_offset_from_registration = 4"
    ),
    "session_count": Sum(SESSIONS, "count(*)", "bigint"),
    "valid_session_count": Sum(SESSIONS, "count_if(is_valid_session)", "bigint"),
    # Includes idle and other invalid sessions.
    "play_minutes": Sum(SESSIONS, "sum(session_duration_minutes)"),
    "week_4_retention": Ratio("week4_returned_players", "cohort_players"),
    "net_revenue": Sum(TRANSACTIONS, "sum(net_amount_usd)"),
    "studio_net_revenue": Sum(TRANSACTIONS, "sum(studio_net_revenue_usd)"),
    # Amounts are unsigned, so reversals increase the total.
    "gross_revenue": Sum(TRANSACTIONS, "sum(gross_amount_usd)"),
    "paying_players": DistinctPlayers(TRANSACTIONS, "net_amount_usd > 0"),
    "arppu": Ratio("net_revenue", "paying_players"),
    # Paying players may have no sessions, so this can exceed 1.
    "payer_conversion_rate": Ratio("paying_players", "monthly_active_players"),
}


def get_base_measures(metrics: Iterable[str]) -> dict[str, Sum | DistinctPlayers]:
    """Return the sums and distinct player counts needed to compute ``metrics``."""
    measures = {}
    for name in metrics:
        if name not in METRICS:
            raise ValueError(
                f"unknown metric {name!r}; choose from {', '.join(METRICS)}"
            )
        metric = METRICS[name]
        measure_names = (
            (metric.numerator, metric.denominator)
            if isinstance(metric, Ratio)
            else (name,)
        )
        measures |= {
            measure_name: METRICS[measure_name] for measure_name in measure_names
        }
    if not measures:
        raise ValueError("name at least one metric")
    return measures


def aggregate(measure: Sum | DistinctPlayers) -> Column:
    """Build the expression that aggregates ``measure`` over a group of fact rows."""
    if isinstance(measure, Sum):
        return F.expr(f"cast({measure.aggregate} as {measure.data_type})")
    return F.expr(f"count(distinct if({measure.condition}, player_id, null))")


def final_value(name: str) -> Column:
    """Build the expression that derives a metric from its aggregated measure columns."""
    metric = METRICS[name]
    return (
        safe_divide(metric.numerator, metric.denominator).alias(name)
        if isinstance(metric, Ratio)
        else F.col(name)
    )
