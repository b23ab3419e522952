SELECT score_id, player_id, title_id, leaderboard_id, score_value, submitted_at, submitted_at::DATE AS submitted_date,
       is_verified, flagged_for_cheating, leaderboard_rank,
       (round(lower_rows * 10000 / greatest(board_rows - 1, 1)) / 10000)::DECIMAL(6, 4) AS score_percentile
FROM raw_high_scores
LEFT JOIN (
    SELECT score_id,
           rank() OVER (board ORDER BY score_value DESC NULLS LAST) AS leaderboard_rank,
           rank() OVER (board ORDER BY score_value NULLS FIRST) - 1 AS lower_rows,
           count(*) OVER board AS board_rows
    FROM raw_high_scores
    WHERE flagged_for_cheating = false
    WINDOW board AS (PARTITION BY leaderboard_id)
) USING (score_id)
