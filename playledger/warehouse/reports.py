"""Builders for the six report tables used by leadership, finance, live operations and player experience.

Each source is aggregated to the report's grain before joining, which keeps the joins small and
prevents double counting.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.dates import month_start, date_sequence
from playledger.functions.numbers import (
    MONEY_TOTAL_TYPE,
    zero_if_null,
    rounded_ratio,
    total,
    sum_where,
)
from playledger.functions.revenue import (
    is_payment,
    is_reversal,
    is_transaction_type,
    paying_players,
    purchase_category,
)
from playledger.operators.joins import join_aggregates
from playledger.operators.ranking import percent_rank, with_rank_counts
from playledger.operators.sizing import materialize_if_large
from playledger.operators.windows import period_delta
from playledger.settings import DEFAULTS, Settings
from playledger.warehouse import layouts
from playledger.warehouse.facts import join_release_windows, pivot_before_after
from playledger.warehouse.rollups import mean_rating


def get_reporting_months(
    settings: Settings, not_before: Column | None = None
) -> Column:
    """Return an array of the start dates of all months that overlap the reporting window."""
    first_month = F.lit(settings.window_start.replace(day=1))
    if not_before is not None:
        first_month = F.greatest(first_month, not_before)
    return date_sequence(first_month, F.lit(settings.window_end), "1 month")


def _revenue_aggregations() -> list[Column]:
    return [
        total("net_amount_usd").alias("net_revenue_usd"),
        total("studio_net_revenue_usd").alias("studio_net_revenue_usd"),
        paying_players().alias("paying_players"),
    ]


def _with_activity_month(transactions: DataFrame) -> DataFrame:
    return transactions.withColumnRenamed("transaction_month", "activity_month")


def title_performance(
    titles: DataFrame,
    monthly_play: DataFrame,
    transactions: DataFrame,
    reviews: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build engagement, revenue and review metrics per title and month since launch, including inactive months.

    ``titles`` is the title dimension and ``monthly_play`` is the output of ``rollups.monthly_play``.
    """
    group_keys = ["title_id", "activity_month"]
    engagement = monthly_play.groupBy(*group_keys).agg(
        F.count("*").alias("monthly_active_players"),
        F.sum("sessions").alias("sessions"),
        F.sum("valid_sessions").alias("valid_sessions"),
        total("valid_minutes").alias("valid_minutes"),
    )
    revenue = (
        _with_activity_month(transactions)
        .groupBy(*group_keys)
        .agg(*_revenue_aggregations())
    )
    review_metrics = reviews.groupBy(
        "title_id", month_start("reviewed_at").alias("activity_month")
    ).agg(
        F.count("*").alias("review_count"),
        mean_rating(precision=22).alias("avg_review_rating"),
    )
    metrics = join_aggregates(group_keys, engagement, revenue, review_metrics)
    zero_fill_cols = metrics.drop(*group_keys, "avg_review_rating").columns
    active_players_col = "monthly_active_players"
    return layouts.TITLE_PERFORMANCE.select(
        titles.select(
            "title_id",
            "title_name",
            "monetization_model",
            "lifecycle_stage",
            F.explode(
                get_reporting_months(settings, not_before=month_start("launch_date"))
            ).alias("activity_month"),
        )
        .join(metrics, group_keys, "left")
        .withColumns({name: zero_if_null(name) for name in zero_fill_cols})
        .withColumns(
            {
                "sessions_per_active_player": rounded_ratio(
                    "valid_sessions", active_players_col, 2
                ),
                "avg_session_minutes": rounded_ratio(
                    "valid_minutes", "valid_sessions", 2
                ),
                "arpu_usd": rounded_ratio("net_revenue_usd", active_players_col, 2),
                "arppu_usd": rounded_ratio("net_revenue_usd", "paying_players", 2),
                "payer_conversion_rate": rounded_ratio(
                    "paying_players", active_players_col, 4
                ),
                "map_mom_delta": period_delta(
                    active_players_col, ["title_id"], "activity_month"
                ),
                "net_revenue_mom_delta": period_delta(
                    "net_revenue_usd", ["title_id"], "activity_month"
                ).cast(MONEY_TOTAL_TYPE),
                "has_sufficient_volume": F.col(active_players_col)
                >= settings.min_active_players,
            }
        )
    )


def _aggregate_monthly_revenue(transactions: DataFrame) -> DataFrame:
    """Aggregate monthly revenue by stream, paying players, and top title and player revenue shares in one scan."""
    month_col = "activity_month"
    net_amount = F.col("net_amount_usd")
    revenue_aggs = {
        "net_revenue_usd": total(net_amount),
        "studio_net_revenue_usd": total("studio_net_revenue_usd"),
        "net_revenue_premium_usd": sum_where(
            net_amount, is_transaction_type("premium_purchase")
        ),
        "net_revenue_iap_usd": sum_where(net_amount, is_transaction_type("iap")),
        "net_revenue_season_pass_usd": sum_where(
            net_amount, is_transaction_type("season_pass")
        ),
        "net_revenue_dlc_usd": sum_where(net_amount, is_transaction_type("dlc")),
        "refunds_chargebacks_usd": sum_where(net_amount, is_reversal()),
    }
    title_and_player_totals = (
        _with_activity_month(transactions)
        .groupingSets(
            [(month_col, "title_id"), (month_col, "player_id")],
            month_col,
            "title_id",
            "player_id",
        )
        .agg(
            (F.grouping("player_id") == 1).alias("is_title"),
            F.max(is_payment()).alias("paid"),
            *(agg_expr.alias(name) for name, agg_expr in revenue_aggs.items()),
        )
    )
    is_title = F.col("is_title")

    def top_revenue_share(condition: Column) -> Column:
        revenue = F.when(condition, F.col("net_revenue_usd"))
        return rounded_ratio(F.max(revenue), F.sum(revenue), 4)

    return title_and_player_totals.groupBy(month_col).agg(
        *(total(F.when(is_title, F.col(name))).alias(name) for name in revenue_aggs),
        F.count_if(~is_title & F.col("paid")).alias("paying_players"),
        top_revenue_share(is_title).alias("top_title_revenue_share"),
        top_revenue_share(~is_title).alias("top_player_revenue_share"),
    )


def studio_kpis(
    titles: DataFrame,
    players: DataFrame,
    monthly_play: DataFrame,
    transactions: DataFrame,
    marketing: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build studio-level KPIs for each month of the reporting window.

    Portfolio counts are as of the analysis date and repeat on every row. Each marketing week is
    attributed entirely to the month in which it starts.
    """
    month_col = "activity_month"
    stage = F.col("lifecycle_stage")
    portfolio = titles.agg(
        F.count("*").alias("titles_total"),
        F.count_if(stage == "launch_window").alias("titles_in_launch"),
        F.count_if(stage == "declining").alias("titles_declining"),
        F.count_if(stage == "sunset_candidate").alias("titles_sunset_candidate"),
    )
    engagement = monthly_play.groupBy(month_col).agg(
        F.count_distinct("player_id").alias("monthly_active_players"),
        F.sum("sessions").alias("sessions"),
    )
    registrations = players.groupBy(month_start("registered_at").alias(month_col)).agg(
        F.count("*").alias("new_registrations")
    )
    acquisition = marketing.groupBy(
        month_start("week_start_date").alias(month_col)
    ).agg(
        total("spend_usd").alias("marketing_spend_usd"),
        F.sum("installs").alias("marketing_installs"),
    )
    metrics = join_aggregates(
        [month_col],
        engagement,
        registrations,
        _aggregate_monthly_revenue(transactions),
        acquisition,
    )
    zero_fill_cols = metrics.drop(
        month_col, "top_title_revenue_share", "top_player_revenue_share"
    ).columns
    return layouts.STUDIO_KPIS.select(
        portfolio.withColumn(month_col, F.explode(get_reporting_months(settings)))
        .join(metrics, month_col, "left")
        .withColumns({name: zero_if_null(name) for name in zero_fill_cols})
        .withColumns(
            {
                "payer_conversion_rate": rounded_ratio(
                    "paying_players", "monthly_active_players", 4
                ),
                "arpu_usd": rounded_ratio(
                    "net_revenue_usd", "monthly_active_players", 2
                ),
                "blended_cac_usd": rounded_ratio(
                    "marketing_spend_usd", "new_registrations", 2
                ),
            }
        )
    )


def monetization(
    transactions: DataFrame, skus: DataFrame, titles: DataFrame, monthly_play: DataFrame
) -> DataFrame:
    """Build sales, refund and conversion metrics for each title, purchase category and month with transactions.

    Refunds are attributed to the month they occur in. Legacy (pre-migration) SKU IDs are categorized
    as ``other``; see ``resolve_legacy_skus`` for the effect of mapping them to current SKUs.
    """
    group_keys = ["title_id", "activity_month"]
    is_reversal_row = is_reversal()
    sales = (
        _with_activity_month(transactions)
        .join(skus.select("sku_id", "sku_category"), "sku_id", "left")
        .groupBy(*group_keys, purchase_category().alias("purchase_category"))
        .agg(
            *_revenue_aggregations(),
            F.count_if(~is_reversal_row).alias("purchase_count"),
            F.count_if(is_reversal_row).alias("refund_count"),
            F.count_if("is_first_purchase").alias("first_purchases"),
            sum_where("gross_amount_usd", ~is_reversal_row).alias("gross_revenue_usd"),
            sum_where("gross_amount_usd", is_reversal_row).alias("refund_gross_usd"),
        )
    )
    active_players_col = "monthly_active_players"
    return layouts.MONETIZATION.select(
        sales.join(titles.select("title_id", "title_name"), "title_id", "left")
        .join(
            monthly_play.groupBy(*group_keys).agg(
                F.count("*").alias(active_players_col)
            ),
            group_keys,
            "left",
        )
        .withColumns(
            {
                active_players_col: zero_if_null(active_players_col),
                "attach_rate": rounded_ratio("paying_players", active_players_col, 4),
                "first_purchase_conversion_rate": rounded_ratio(
                    "first_purchases", active_players_col, 4
                ),
                "refund_rate": rounded_ratio(
                    "refund_gross_usd", "gross_revenue_usd", 4
                ),
            }
        )
    )


def aggregate_release_window_revenue(
    releases: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the title's net revenue before and after each release that has transactions in its window."""
    return pivot_before_after(
        join_release_windows(transactions, releases, "transaction_at", settings)
        .groupBy("release_id", "is_after")
        .agg(total("net_amount_usd").alias("net_revenue"))
    )


def release_health(
    releases: DataFrame,
    titles: DataFrame,
    revenue: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extend the release facts with before/after deltas, release window revenue and a regression flag.

    ``regressed_release`` is null when no regression condition is true and at least one is null.
    """

    def metric_delta(metric: str) -> Column:
        return F.col(f"{metric}_10d_after") - F.col(f"{metric}_10d_before")

    has_schedule_overrun = F.col("is_over_budget") & (
        F.col("dev_days_variance_pct") > settings.schedule_overrun
    )
    has_high_crash_rate = F.col("crash_rate_10d_after") > settings.crash_rate_ceiling
    return layouts.RELEASE_HEALTH.select(
        releases.join(
            titles.select("title_id", "title_name", "lifecycle_stage"),
            "title_id",
            "left",
        )
        .join(revenue, "release_id", "left")
        .withColumns(
            {
                name: zero_if_null(name)
                for name in ("net_revenue_10d_before", "net_revenue_10d_after")
            }
        )
        .withColumns(
            {
                "active_players_delta": metric_delta("active_players"),
                "avg_minutes_delta": metric_delta("avg_minutes").cast("decimal(12,2)"),
                "crash_rate_delta": metric_delta("crash_rate").cast("decimal(6,4)"),
                "net_rev_per_active_before": rounded_ratio(
                    "net_revenue_10d_before", "active_players_10d_before", 2
                ),
                "net_rev_per_active_after": rounded_ratio(
                    "net_revenue_10d_after", "active_players_10d_after", 2
                ),
                "regressed_release": F.col("made_engagement_worse")
                | has_high_crash_rate
                | has_schedule_overrun,
            }
        )
    )


def build_weekly_activity_flags(
    sessions: DataFrame, week_col: Column, weeks: Iterable[int]
) -> DataFrame:
    """Return per-player ``week_<n>`` flags indicating which of ``weeks`` had a session."""
    weeks = list(weeks)
    return (
        sessions.select("player_id", week_col.alias("week"))
        .filter(F.col("week").isin(weeks))
        .groupBy("player_id")
        .agg(*(F.expr(f"max(week = {week}) as week_{week}") for week in weeks))
    )


def cohort_retention(
    players: DataFrame, sessions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build cohort retention by registration month, acquisition channel and week since registration.

    A week is observable once it has started, measured from the first day of the cohort month, so
    retention is understated for recent cohorts. Players with a null channel form their own cohorts
    but are never counted as retained.
    """
    weeks = range(settings.last_retention_week + 1)
    cohorts = (
        players.join(
            build_weekly_activity_flags(
                sessions, F.col("week_offset_from_registration"), weeks
            ),
            "player_id",
            "left",
        )
        .groupBy(
            month_start("registered_at").alias("registration_cohort_month"),
            "acquisition_channel",
        )
        .agg(
            F.count("*").alias("cohort_size"),
            F.array(*(F.count_if(f"week_{week}") for week in weeks)).alias("back"),
        )
        .select("*", F.posexplode("back").alias("week", "returned"))
    )
    retained_players = F.when(
        F.col("acquisition_channel").isNotNull(), F.col("returned")
    ).otherwise(0)
    is_observable = (
        F.date_add("registration_cohort_month", F.col("week") * 7) <= settings.as_of
    )
    return layouts.COHORT_RETENTION.select(
        cohorts.withColumns(
            {
                "week_offset": F.col("week").cast("bigint"),
                "retained_players": retained_players,
                "is_observable": is_observable,
                "retention_rate": F.when(
                    is_observable,
                    rounded_ratio(retained_players, "cohort_size", 4, precision=5),
                ),
            }
        )
    )


def best_scores(scores: DataFrame) -> DataFrame:
    """Return the best score and submission count per player, title and leaderboard, using unflagged rows only."""
    return (
        scores.filter("not flagged_for_cheating")
        .groupBy("player_id", "title_id", "leaderboard_id")
        .agg(
            F.max("score_value").alias("best_score"),
            F.count("*").alias("legit_submissions"),
        )
    )


def leaderboard_standings(scores: DataFrame) -> DataFrame:
    """Rank each player's best unflagged score within its leaderboard and across all leaderboards.

    Players with only flagged scores on a leaderboard are excluded from it; ``anti_cheat_watchlist``
    lists them.
    """
    score_values = scores.selectExpr("leaderboard_id", "score_value as best_score")
    player_best_scores = materialize_if_large(best_scores(scores), "best-scores")
    ranked_scores = with_rank_counts(
        player_best_scores,
        "best_score",
        ["leaderboard_id"],
        overall=True,
        values_from=score_values,
    )
    flagged_counts = (
        scores.filter("flagged_for_cheating")
        .groupBy("player_id", "leaderboard_id")
        .agg(F.count("*").alias("flagged_submissions"))
    )
    return layouts.LEADERBOARD_STANDINGS.select(
        ranked_scores.join(
            flagged_counts, ["player_id", "leaderboard_id"], "left"
        ).withColumns(
            {
                "rank_in_leaderboard": F.col("rows_above") + 1,
                "leaderboard_player_count": F.col("group_rows"),
                "flagged_submissions": zero_if_null("flagged_submissions"),
                "percentile_in_leaderboard": percent_rank("rows_below", "group_rows"),
                "percentile_global": percent_rank("all_rows_below", "all_rows"),
            }
        )
    )
