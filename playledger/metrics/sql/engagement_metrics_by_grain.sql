-- uses: session_facts
SELECT grain, date_trunc(grain, session_date)::DATE AS period_start, title_id,
       count(DISTINCT player_id) AS monthly_active_players, count(DISTINCT player_id) AS cohort_players,
       count(DISTINCT player_id) FILTER (week_offset_from_registration = 4) AS week4_returned_players,
       count(*) AS session_count, count(*) FILTER (is_valid_session) AS valid_session_count,
       sum(session_duration_minutes)::DECIMAL(22, 2) AS play_minutes,
       week4_returned_players / cohort_players AS week_4_retention
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM session_facts)
GROUP BY grain, period_start, ROLLUP (title_id)
