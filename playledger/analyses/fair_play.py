"""Fair play analyses: anti-cheat watchlist, linked account detection and cross-leaderboard skill ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playledger.operators.components import connected_components
from playledger.operators.joins import join_lookup, union_all
from playledger.operators.sizing import materialize_if_large, estimate_partition_count
from playledger.sources.folders import materialize

SKILL_ITERATIONS = 10


def anti_cheat_watchlist(
    scores: DataFrame, standings: DataFrame, players: DataFrame
) -> DataFrame:
    """List every player with a flagged score, including players excluded from the standings."""
    is_flagged = F.col("flagged_for_cheating")
    flagged_at = F.when(is_flagged, F.col("submitted_at"))
    player_board_stats = scores.groupBy("player_id", "leaderboard_id").agg(
        F.count_if(is_flagged).alias("flagged"),
        F.count_if(~is_flagged).alias("clean"),
        F.count("*").alias("submissions"),
        F.min(flagged_at).alias("first_flagged_at"),
        F.max(flagged_at).alias("last_flagged_at"),
    )
    is_flagged_board = F.col("leaderboard_id").isNotNull() & (F.col("flagged") > 0)
    player_stats = player_board_stats.groupBy("player_id").agg(
        F.sum("flagged").alias("flagged_submissions"),
        F.sum("submissions").alias("total_submissions"),
        F.count_if(is_flagged_board).alias("flagged_boards"),
        F.count_if(is_flagged_board & (F.col("clean") == 0)).alias(
            "flagged_only_boards"
        ),
        F.min("first_flagged_at").alias("first_flagged_at"),
        F.max("last_flagged_at").alias("last_flagged_at"),
    )
    best_ranks = standings.groupBy("player_id").agg(
        F.min("rank_in_leaderboard").alias("best_clean_rank")
    )
    return (
        player_stats.filter("flagged_submissions > 0")
        .join(best_ranks, "player_id", "left")
        .join(players.select("player_id", "account_status"), "player_id", "left")
    )


def cross_leaderboard_skill(
    scores: DataFrame, passes: int = SKILL_ITERATIONS
) -> DataFrame:
    """Estimate each player's skill as a multiplier on the typical best score, independent of leaderboard scale.

    The log best score is modelled as a leaderboard baseline plus player skill, fitted by alternating
    least squares. Adding 1 to the denominator shrinks the multiplier towards 1 for players on few leaderboards.
    Best scores are partitioned by player and cached, so each iteration shuffles only per-leaderboard partial sums.
    """
    log_best_scores = (
        scores.filter(
            "not flagged_for_cheating and leaderboard_id is not null and score_value > 0"
        )
        .groupBy("player_id", "leaderboard_id")
        .agg(F.log(F.max("score_value")).alias("y"))
        .repartition(estimate_partition_count(scores), "player_id")
        .withColumn("boards", F.count("*").over(Window.partitionBy("player_id")))
        .persist()
    )

    def with_baselines(ratings: DataFrame) -> DataFrame:
        baselines = materialize(
            ratings.groupBy("leaderboard_id").agg(F.expr("avg(y - skill) as level")),
            "levels",
        )
        return join_lookup(
            log_best_scores, baselines, "leaderboard_id", "inner", spread_by="player_id"
        )

    try:
        ratings = log_best_scores.withColumn("skill", F.lit(0.0))
        for _ in range(passes - 1):
            skill = F.expr(
                "sum(y - level) over (partition by player_id) / (boards + 1)"
            )
            ratings = with_baselines(ratings).withColumn("skill", skill)
        skill_factor = F.expr("exp(sum(y - level) / (boards + 1)) as skill_factor")
        return materialize(
            with_baselines(ratings).groupBy("player_id", "boards").agg(skill_factor),
            "skills",
        )
    finally:
        log_best_scores.unpersist()


def linked_account_groups(players: DataFrame, scores: DataFrame) -> DataFrame:
    """Find connected components of known accounts linked by shared emails or identical flagged submissions.

    Accounts that share a match key are linked to the smallest id among them, giving n - 1 edges instead of all pairs.
    """
    submission_cols = ["leaderboard_id", "score_value", "submitted_at"]
    emails = players.filter("email_address <> ''").select("player_id", "email_address")
    flagged_scores = (
        scores.filter("flagged_for_cheating")
        .select("player_id", *submission_cols)
        .dropna()
        .distinct()
    )
    match_keys = union_all(
        [emails, flagged_scores.join(players, "player_id", "left_semi")]
    ).select("player_id", F.struct("email_address", *submission_cols).alias("trace"))
    hubs = match_keys.groupBy("trace").agg(
        F.min("player_id").alias("hub"), F.max("player_id").alias("last")
    )
    edges = join_lookup(
        match_keys,
        materialize_if_large(hubs.filter("hub < last"), "hubs"),
        "trace",
        "inner",
        "player_id",
    )
    members = connected_components(edges.select("player_id", "hub")).toDF(
        "player_id", "group_id"
    )

    banned_members = members.join(
        players.filter("account_status = 'banned'"), "player_id", "left_semi"
    )
    group_stats = (
        union_all([members, banned_members.withColumnRenamed("player_id", "banned_id")])
        .groupBy("group_id")
        .agg(
            F.count("player_id").alias("group_size"),
            F.count("banned_id").alias("banned_accounts"),
        )
    )
    return join_lookup(members, group_stats, "group_id", "inner", spread_by="player_id")
