-- uses: clean_sessions
WITH played AS (
    SELECT player_id, title_id, session_id, session_start_at AS began,
           session_start_at + to_seconds(duration_seconds) AS ended
    FROM clean_sessions WHERE player_id IS NOT NULL AND duration_seconds BETWEEN 1 AND 21600
), marked AS (
    SELECT *, began >= max(ended) OVER earlier + INTERVAL 30 MINUTE AS opens
    FROM played
    WINDOW earlier AS (
        PARTITION BY player_id ORDER BY began, session_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT player_id, min(began) AS visit_start_at, max(ended) AS visit_end_at, count(*) AS sessions,
       count(DISTINCT title_id) AS titles_played
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY player_id ORDER BY began, session_id) AS visit FROM marked)
GROUP BY player_id, visit
