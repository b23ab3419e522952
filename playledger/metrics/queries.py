"""Entry points that compute metrics from the Parquet feeds in ``data_dir``."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.metrics.bitmaps import DailySummaries
from playledger.metrics.definitions import SESSIONS, TRANSACTIONS, get_base_measures
from playledger.metrics.evaluation import compute_metrics, compute_metrics_at_all_grains
from playledger.operators.joins import union_all
from playledger.plans.studio import Studio
from playledger.plans.warehouse import open_studio
from playledger.sources.folders import create_scratch_folder


class MetricRequest(NamedTuple):
    """Metric names, with the time grain, grouping columns and SQL filter used to compute them."""

    metrics: Sequence[str]
    grain: str | None = None
    by: Sequence[str] = ()
    where: str | None = None


# The breakdowns shown on the studio's standard dashboard.
PREDEFINED_REQUESTS = {
    "network": MetricRequest(
        ["session_count", "play_minutes"], "week", ["network_type"], "is_valid_session"
    ),
    "stream": MetricRequest(
        ["net_revenue", "gross_revenue"], "quarter", ["revenue_stream_group"]
    ),
    "storefront": MetricRequest(["payer_conversion_rate"], "month", ["platform_id"]),
}


def run_metric_request(studio: Studio, request: MetricRequest) -> DataFrame:
    """Compute a request from only the fact tables it needs, joining releases only if it references them."""
    needs_releases = (
        "_in_effect" in " ".join([*request.by, request.where or ""]).lower()
    )
    sources = {
        SESSIONS: "session_facts" if needs_releases else "enriched_sessions",
        TRANSACTIONS: "transaction_facts",
    }
    required_facts = {
        measure.fact for measure in get_base_measures(request.metrics).values()
    }
    return compute_metrics(
        {fact: getattr(studio, sources[fact]) for fact in required_facts}, *request
    )


def query_metrics(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Run the predefined requests and return one row per request, period, group and metric."""
    group_cols = ("session_date", "network_type", "platform_id")
    measure_cols = ("player_id", "is_valid_session", "session_duration_minutes")
    studio = open_studio(spark, data_dir, warehouse).computing_once(
        "enriched_sessions", *group_cols, *measure_cols
    )
    return union_all(
        run_metric_request(studio, request)
        .select(
            F.lit(name).alias("request"),
            "period_start",
            F.col(*request.by).alias("group_value"),
            *(F.col(metric).cast("double") for metric in request.metrics),
        )
        .unpivot(
            ["request", "period_start", "group_value"],
            list(request.metrics),
            "metric",
            "metric_value",
        )
        for name, request in PREDEFINED_REQUESTS.items()
    )


def monthly_studio_performance(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return net revenue, active players and payer conversion for every month with sessions or revenue."""
    request = MetricRequest(
        ["net_revenue", "monthly_active_players", "payer_conversion_rate"], "month"
    )
    monthly_df = run_metric_request(open_studio(spark, data_dir, warehouse), request)
    return monthly_df.withColumnRenamed("period_start", "activity_month")


def revenue_by_title_month(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return net revenue and average revenue per paying player (ARPPU) by title and month."""
    request = MetricRequest(["net_revenue", "arppu"], "month", ["title_id"])
    revenue_df = run_metric_request(open_studio(spark, data_dir, warehouse), request)
    return revenue_df.selectExpr(
        "title_id", "period_start as activity_month", "net_revenue", "arppu"
    )


def week4_retention_by_cohort(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the share of a title's players who played it in their week 4, by registration cohort."""
    metrics = ["cohort_players", "week4_returned_players", "week_4_retention"]
    request = MetricRequest(metrics, by=["title_id", "registration_cohort_month"])
    return run_metric_request(open_studio(spark, data_dir, warehouse), request)


def engagement_metrics_by_grain(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return all session metrics at every time grain, per title and for the whole studio."""
    player_metrics = [
        "monthly_active_players",
        "cohort_players",
        "week4_returned_players",
    ]
    metrics = [
        *player_metrics,
        "session_count",
        "valid_session_count",
        "play_minutes",
        "week_4_retention",
    ]
    return compute_metrics_at_all_grains(
        open_studio(spark, data_dir, warehouse).enriched_sessions, metrics
    )


def revenue_metrics_by_grain(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return all revenue metrics at every time grain, per title and for the whole studio."""
    metrics = [
        "net_revenue",
        "studio_net_revenue",
        "gross_revenue",
        "paying_players",
        "arppu",
    ]
    return compute_metrics_at_all_grains(
        open_studio(spark, data_dir, warehouse).transaction_facts, metrics
    )


def metrics_from_bitmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact weekly and monthly players, payers and revenue, per title and overall, from daily summaries."""
    summaries = _build_daily_summaries(Studio.from_parquet(spark, data_dir))
    session_metrics = ["monthly_active_players", "session_count", "week_4_retention"]
    metrics = [
        *session_metrics,
        "paying_players",
        "net_revenue",
        "payer_conversion_rate",
    ]
    metric_dfs = (
        summaries.metrics(metrics, grain, group_cols).withColumn("grain", F.lit(grain))
        for grain in ("week", "month")
        for group_cols in (["title_id"], [])
    )
    return union_all(metric_dfs).select("grain", "period_start", "title_id", *metrics)


def weekly_player_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each title's retained, gained and churned players week over week, using set operations on daily bitmaps."""
    turnover_df = _build_daily_summaries(Studio.from_parquet(spark, data_dir)).turnover(
        "week", ["title_id"]
    )
    return turnover_df.withColumnRenamed("period_start", "week_start_date")


def trailing_title_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trailing 7- and 28-day players, payers and revenue per title and day, from daily bitmaps."""
    summaries = _build_daily_summaries(Studio.from_parquet(spark, data_dir))
    metrics = [
        "monthly_active_players",
        "session_count",
        "paying_players",
        "net_revenue",
        "payer_conversion_rate",
    ]
    metric_dfs = (
        summaries.trailing(metrics, days, ["title_id"]).withColumn(
            "window_days", F.lit(days)
        )
        for days in (7, 28)
    )
    trailing_df = union_all(metric_dfs).select(
        "window_days", "window_end", "title_id", *metrics
    )
    return trailing_df.withColumnRenamed("monthly_active_players", "active_players")


def _build_daily_summaries(studio: Studio) -> DailySummaries:
    summaries = DailySummaries(
        studio.spark, create_scratch_folder(studio.spark, "daily-summaries")
    )
    summaries.add(
        {SESSIONS: studio.enriched_sessions, TRANSACTIONS: studio.transaction_facts},
        "all",
    )
    return summaries
