"""Streaming job on the score feed: the top-ranked players of each leaderboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.joins import union_all
from playledger.operators.ranking import filter_top_ranks
from playledger.operators.windows import first_per_key
from playledger.streaming.job import FeedReader, StreamJob


class LeaderboardTopStream(StreamJob):
    """Maintains the top ten players of each leaderboard, including ties.

    The top-ranked rows are the only state. A leaderboard's cutoff score never decreases, so any
    score below it can be discarded.
    """

    columns = """
        leaderboard_id string, player_id string, best_score decimal(38,0), achieved_at timestamp_ntz,
        board_rank bigint"""
    key = ("leaderboard_id", "player_id")

    places = 10

    def source(self, feeds: FeedReader) -> DataFrame:
        return (
            feeds("raw_high_scores")
            .filter(
                "not flagged_for_cheating and leaderboard_id is not null and score_value is not null"
            )
            .selectExpr(
                *self.key, "score_value as best_score", "submitted_at as achieved_at"
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        previous_top_scores = self.table.read(batch_id).drop("board_rank")
        score_order = [F.desc("best_score"), F.asc_nulls_last("achieved_at")]
        best_per_player = first_per_key(
            union_all([previous_top_scores, batch]), self.key, score_order
        )
        top_scores = filter_top_ranks(
            best_per_player, "leaderboard_id", "best_score", self.places
        )
        self.table.write(
            batch_id,
            top_scores.withColumnRenamed("rank", "board_rank"),
            deletes=previous_top_scores,
        )
