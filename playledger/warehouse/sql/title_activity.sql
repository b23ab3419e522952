-- uses: session_facts
SELECT *, DATE '2026-08-05' - last_session_at::DATE AS days_since_last_session
FROM (
    SELECT title_id, count(*) AS lifetime_sessions, count(DISTINCT player_id) AS lifetime_players,
           min(session_start_at) AS first_session_at, max(session_start_at) AS last_session_at,
           count(*) FILTER (session_date >= '2026-06-06') AS sessions_last_60d,
           count(DISTINCT player_id) FILTER (session_date >= '2026-05-07') AS active_players_last_90d
    FROM session_facts GROUP BY title_id
)
LEFT JOIN (
    SELECT title_id, try_cast(round(sum(rating) * 100 / count(rating)) / 100 AS DECIMAL(4, 2)) AS avg_review_rating,
           count(*) AS review_count,
           (round(count(*) FILTER (is_recommended) * 10000 / count(*)) / 10000)::DECIMAL(5, 4) AS recommend_rate
    FROM raw_reviews GROUP BY title_id
) USING (title_id)
