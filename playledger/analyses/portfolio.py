"""Portfolio review metrics: declining titles and weekend versus weekday engagement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.dates import is_weekend, date_sequence
from playledger.functions.numbers import zero_if_null, safe_divide, sum_where
from playledger.operators.joins import join_aggregates
from playledger.settings import DEFAULTS, Settings
from playledger.warehouse.rollups import valid_minutes

QUARTER_DAYS = 90
# Session columns required by the sunset shortlist and its upstream title dimension.
PLAY_COLUMNS = (
    "player_id",
    "title_id",
    "session_start_at",
    "session_date",
    "session_month",
    "is_valid_session",
    "session_duration_minutes",
)


def sunset_shortlist(
    titles: DataFrame,
    sessions: DataFrame,
    transactions: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Filter the title dimension to sunset candidates and titles whose players and revenue both declined.

    Compares the two quarters ending the day before the analysis date. A relative change is null unless the
    prior value is positive. Titles with few players are flagged rather than dropped.
    """
    start_date = settings.days_back(2 * QUARTER_DAYS)
    end_date = settings.days_back(1)
    in_recent_quarter = F.col("is_recent")

    def filter_to_quarters(df: DataFrame, date_col: str) -> DataFrame:
        is_recent = F.col(date_col) >= settings.days_back(QUARTER_DAYS)
        return df.filter(F.col(date_col).between(start_date, end_date)).withColumn(
            "is_recent", is_recent
        )

    def relative_change(measure: str) -> Column:
        prior = F.col(f"prior_{measure}")
        return F.when(prior > 0, safe_divide(F.col(f"recent_{measure}") - prior, prior))

    player_counts = (
        filter_to_quarters(sessions, "session_date")
        .select("title_id", "player_id", in_recent_quarter)
        .distinct()
        .groupBy("title_id")
        .agg(
            F.count_if(~in_recent_quarter).alias("prior_players"),
            F.count_if(in_recent_quarter).alias("recent_players"),
        )
    )
    revenue = (
        filter_to_quarters(transactions, "transaction_date")
        .groupBy("title_id")
        .agg(
            sum_where("net_amount_usd", ~in_recent_quarter).alias("prior_net_usd"),
            sum_where("net_amount_usd", in_recent_quarter).alias("recent_net_usd"),
        )
    )
    measures = join_aggregates(["title_id"], player_counts, revenue)
    return (
        titles.select(
            "title_id",
            "title_name",
            "lifecycle_stage",
            "sunset_date",
            "days_since_last_session",
        )
        .join(measures, "title_id", "left")
        .withColumns({name: zero_if_null(name) for name in measures.columns[1:]})
        .withColumns(
            {
                "players_change": relative_change("players"),
                "revenue_change": relative_change("net_usd"),
                "is_falling": F.expr(
                    "recent_players < prior_players and recent_net_usd < prior_net_usd"
                ),
                "has_sufficient_volume": F.col("prior_players")
                >= settings.min_active_players,
            }
        )
        .filter("is_falling or lifecycle_stage = 'sunset_candidate'")
    )


def weekend_lift(
    titles: DataFrame, sessions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute weekend and weekday daily means of sessions, players and valid minutes per title, and their ratio.

    Covers every date in the reporting window from the title's launch onward. Dates with no activity count as 0.
    """
    metrics = {
        "sessions": F.count("*"),
        "active_players": F.count_distinct("player_id"),
        "valid_minutes": valid_minutes(),
    }
    daily = sessions.groupBy("title_id", "session_date").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    dates = date_sequence(
        F.greatest("launch_date", F.lit(settings.window_start)),
        F.lit(settings.window_end),
        "1 day",
    )
    day_types = {
        "weekend": is_weekend("session_date"),
        "weekday": ~is_weekend("session_date"),
    }
    means = {
        day_type: safe_divide(
            F.sum(F.when(cond, zero_if_null("value"))), F.count_if(cond)
        )
        for day_type, cond in day_types.items()
    }
    return (
        titles.select("title_id", F.explode_outer(dates).alias("session_date"))
        .join(daily, ["title_id", "session_date"], "left")
        .unpivot(["title_id", "session_date"], list(metrics), "metric", "value")
        .groupBy("title_id", "metric")
        .agg(
            *(
                F.count_if(cond).alias(f"{day_type}_days")
                for day_type, cond in day_types.items()
            ),
            *(mean.alias(f"{day_type}_mean") for day_type, mean in means.items()),
        )
        .withColumn("lift", safe_divide("weekend_mean", "weekday_mean"))
    )
