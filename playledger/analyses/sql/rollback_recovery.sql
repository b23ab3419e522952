-- uses: session_facts
WITH rollbacks AS (
    SELECT DISTINCT ON (r.release_id) r.release_id, r.title_id, r.released_at,
           u.release_id AS undone_release_id, u.released_at AS bad_since
    FROM raw_releases r LEFT JOIN raw_releases u ON u.title_id = r.title_id AND u.released_at < r.released_at
    WHERE r.is_rollback
    ORDER BY r.release_id, u.released_at DESC, u.release_id DESC
), returns AS (
    SELECT DISTINCT release_id, player_id FROM rollbacks JOIN session_facts USING (title_id)
    WHERE session_start_at >= released_at AND session_start_at < released_at + INTERVAL 240 HOUR
)
SELECT r.release_id, r.title_id, undone_release_id, count(session_id) AS bad_sessions,
       count(*) FILTER (crashed_flag) AS bad_crashes,
       count(DISTINCT s.player_id) FILTER (crashed_flag) AS crashed_players,
       count(DISTINCT back.player_id) FILTER (crashed_flag) AS recovered_players
FROM rollbacks r
LEFT JOIN session_facts s
    ON s.title_id = r.title_id AND session_start_at >= bad_since AND session_start_at < released_at
LEFT JOIN returns back ON back.release_id = r.release_id AND back.player_id = s.player_id
GROUP BY ALL
