-- uses: clean_sessions, clean_titles
SELECT title_id, title_name, count(*) AS sessions, count(*) / (SELECT count(*) FROM clean_sessions) AS session_share,
       max(session_start_at) AS last_session_at,
       count(*) FILTER (session_start_at >= '2026-06-05') AS sessions_since_cutoff
FROM clean_sessions LEFT JOIN clean_titles USING (title_id)
GROUP BY title_id, title_name
