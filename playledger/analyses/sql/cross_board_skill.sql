WITH RECURSIVE passes AS (
    SELECT 0 AS pass, player_id, leaderboard_id, ln(max(score_value)::DOUBLE) AS y, 0::DOUBLE AS skill
    FROM raw_high_scores
    WHERE NOT flagged_for_cheating AND leaderboard_id IS NOT NULL AND score_value > 0
    GROUP BY player_id, leaderboard_id
    UNION ALL
    SELECT pass + 1, player_id, leaderboard_id, y, sum(y - level) OVER player / (count(*) OVER player + 1)
    FROM (SELECT *, avg(y - skill) OVER (PARTITION BY leaderboard_id) AS level FROM passes WHERE pass < 10)
    WINDOW player AS (PARTITION BY player_id)
)
SELECT player_id, count(*) AS boards, exp(any_value(skill)) AS skill_factor FROM passes WHERE pass = 10 GROUP BY ALL
