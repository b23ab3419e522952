"""Approximate aggregations using bounded-size sketches, trading a known error for much cheaper jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.functions.dates import GRAINS, period_start
from playledger.operators.blocks import sample_boundaries, with_value_block

# 2^14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# With this many counters per title, the error in a player's count is under 0.2% of the title's sessions.
HEAVY_HITTER_COUNTERS = 2_000
# With this many split points, the probability that any block holds 2% of the rows is below 1e-14.
PERCENTILE_SPLIT_COUNT = 2_000


def daily_player_sketches(sessions: DataFrame) -> DataFrame:
    """Compute the session count and a mergeable HyperLogLog sketch of players per title and day."""
    return sessions.groupBy("title_id", "session_date").agg(
        F.count("*").alias("sessions"),
        F.hll_sketch_agg(F.xxhash64("player_id"), HLL_LG_CONFIG_K).alias("players"),
    )


def active_players_from_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up sessions and estimated players to every grain, per title and overall (null ``title_id``)."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start("session_date", grain).alias("start"),
        )
        for grain in GRAINS
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)).alias("grain", "period_start"))
        .withColumn("title_id", F.expr("explode(array(title_id, null))"))
        .groupBy("grain", "period_start", "title_id")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.hll_sketch_estimate(F.hll_union_agg("players")).alias("active_players"),
        )
    )


def session_length_quantiles(
    sessions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of valid session length by title and month. Values are observed, not interpolated."""
    quantiles = F.percentile_approx(
        "duration_seconds", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        sessions.filter("is_valid_session")
        .groupBy("title_id", "session_month")
        .agg(
            F.count("*").alias("valid_sessions"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .selectExpr("*", "explode(quantiles) as (level, duration_seconds)")
        .selectExpr(
            "title_id",
            "session_month",
            "bigint(level) as percentile_level",
            "valid_sessions",
            "duration_seconds",
        )
    )


def heavy_hitter_players(sessions: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find accounts with roughly ``min_share`` or more of a title's sessions, e.g. kiosks, bots and shared logins."""
    top_players = F.expr(
        f"approx_top_k(player_id, {int(1 / min_share) + 1}, {HEAVY_HITTER_COUNTERS})"
    )
    return (
        sessions.groupBy("title_id")
        .agg(F.count("*").alias("title_sessions"), top_players.alias("commonest"))
        .selectExpr(
            "title_id",
            "title_sessions",
            "inline(commonest) as (player_id, estimated_sessions)",
        )
        .filter(F.col("estimated_sessions") >= F.col("title_sessions") * min_share)
        .select("title_id", "player_id", "title_sessions", "estimated_sessions")
    )


def global_score_percentiles(best_scores: DataFrame) -> DataFrame:
    """Estimate each best score's global percentile rank without sorting or shuffling the scores.

    Rows are bucketed into blocks between sampled boundaries and assigned their block's midpoint rank.
    A score equal to a boundary, as any frequent score will be, gets its exact percentile.
    """
    row_count = best_scores.count()
    boundaries = sample_boundaries(
        best_scores, "best_score", row_count, PERCENTILE_SPLIT_COUNT
    )
    bucketed = with_value_block(best_scores, "best_score", boundaries)
    block_size = F.col("count")
    rows_before_block = (
        F.sum(block_size).over(Window.orderBy("value_block")) - block_size
    )
    offset_in_block = F.when(
        F.col("value_block") % 2 == 0, (block_size - 1) / 2
    ).otherwise(0)
    percentile = (rows_before_block + offset_in_block) / max(row_count - 1, 1)
    # Small enough to broadcast: there are two blocks per boundary, regardless of the number of scores.
    block_percentiles = (
        bucketed.groupBy("value_block")
        .count()
        .select("value_block", percentile.alias("percentile_global"))
    )
    return bucketed.join(F.broadcast(block_percentiles), "value_block", "left").select(
        "player_id", "title_id", "leaderboard_id", "best_score", "percentile_global"
    )
