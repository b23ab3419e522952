SELECT b.*,
       rank() OVER (board ORDER BY best_score DESC NULLS LAST) AS rank_in_leaderboard,
       count(*) OVER board AS leaderboard_player_count,
       (SELECT count(*) FROM raw_high_scores f
        WHERE f.flagged_for_cheating AND f.player_id = b.player_id AND f.leaderboard_id = b.leaderboard_id
       ) AS flagged_submissions,
       (round((rank() OVER (board ORDER BY best_score NULLS FIRST) - 1) * 10000 / greatest(count(*) OVER board - 1, 1))
        / 10000)::DECIMAL(6, 4) AS percentile_in_leaderboard,
       (round((rank() OVER (ORDER BY best_score NULLS FIRST) - 1) * 10000 / greatest(count(*) OVER () - 1, 1))
        / 10000)::DECIMAL(6, 4) AS percentile_global
FROM (
    SELECT player_id, title_id, leaderboard_id, max(score_value) AS best_score, count(*) AS legit_submissions
    FROM raw_high_scores WHERE flagged_for_cheating = false GROUP BY ALL
) b
WINDOW board AS (PARTITION BY leaderboard_id)
