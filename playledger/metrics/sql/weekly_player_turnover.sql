-- uses: session_facts
SELECT week_start_date, title_id, count(is_now) AS players, count(*) FILTER (is_now AND was_before) AS retained,
       count(*) FILTER (was_before IS NULL) AS gained, count(*) FILTER (is_now IS NULL) AS lost
FROM (SELECT DISTINCT session_week AS week_start_date, title_id, player_id, true AS is_now FROM session_facts)
FULL JOIN (SELECT DISTINCT session_week + 7 AS week_start_date, title_id, player_id, true AS was_before FROM session_facts)
USING (week_start_date, title_id, player_id)
GROUP BY ALL
