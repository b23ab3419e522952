-- uses: calendar_dimension, session_facts
SELECT t.title_id, date_day,
       count(DISTINCT player_id) FILTER (session_date = date_day) AS active_1d,
       count(DISTINCT player_id) FILTER (session_date > date_day - 7) AS active_7d,
       count(DISTINCT player_id) AS active_30d,
       active_1d / nullif(active_30d, 0) AS stickiness
FROM raw_titles t
JOIN calendar_dimension ON is_within_history_window AND date_day >= launch_date
LEFT JOIN (
    SELECT DISTINCT title_id, player_id, session_date FROM session_facts
) s ON s.title_id = t.title_id AND session_date BETWEEN date_day - 29 AND date_day
GROUP BY t.title_id, date_day
