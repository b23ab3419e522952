"""Record-level validation of raw, uncleaned feeds before they are published downstream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.joins import join_lookup, union_all

# The SQL predicate that detects each problem, evaluated after joining a record to its parent tables.
PROBLEM_CONDITIONS = {
    "orphan_player": "player_found is null",
    "orphan_title": "title_found is null",
    "orphan_sku": "sku_id is not null and sku_found is null",
    "not_released": "pair_found is null",
    "before_registration": "session_start_at < registered_at",
    "before_platform_launch": "cast(session_start_at as date) < platform_launch_date",
}


def feed_problems(read_raw: Callable[[str], DataFrame]) -> DataFrame:
    """Return one row per feed, record and problem, scanning each feed once. ``read_raw`` loads a feed by name."""
    players = read_raw("raw_players").selectExpr(
        "player_id", "registered_at", "true as player_found"
    )
    titles = read_raw("raw_titles").selectExpr("title_id", "true as title_found")
    skus = read_raw("raw_skus").selectExpr("sku_id", "true as sku_found")
    title_platforms = read_raw("raw_title_platforms").selectExpr(
        "title_id", "platform", "platform_launch_date", "true as pair_found"
    )

    def flag_problems(feed: str, *problems: str) -> DataFrame:
        records = read_raw(feed)
        id_column = records.columns[0]
        if "orphan_player" in problems:
            records = join_lookup(
                records, players, "player_id", "left", spread_by=id_column
            )
        if "orphan_sku" in problems:
            records = records.join(skus, "sku_id", "left")
        if "not_released" in problems:
            records = records.join(title_platforms, ["title_id", "platform"], "left")
        stack_args = ", ".join(
            f"'{problem}', {PROBLEM_CONDITIONS[problem]}" for problem in problems
        )
        return records.join(titles, "title_id", "left").selectExpr(
            f"'{feed}' as feed",
            f"{id_column} as record_id",
            f"stack({len(problems)}, {stack_args}) as (problem, found)",
        )

    orphan_types = ("orphan_player", "orphan_title")
    flagged_dfs = [
        flag_problems(
            "raw_play_sessions",
            *orphan_types,
            "not_released",
            "before_registration",
            "before_platform_launch",
        ),
        flag_problems("raw_transactions", *orphan_types, "orphan_sku"),
        flag_problems("raw_high_scores", *orphan_types),
        flag_problems("raw_reviews", *orphan_types),
        flag_problems("raw_skus", "orphan_title"),
    ]
    return union_all(flagged_dfs).filter(F.col("found")).drop("found").distinct()


def is_publishable(problems: DataFrame) -> bool:
    """Return True if no record failed validation."""
    return problems.isEmpty()
