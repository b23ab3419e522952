-- uses: session_facts
SELECT title_id, registration_cohort_month, count(DISTINCT player_id) AS cohort_players,
       count(DISTINCT player_id) FILTER (week_offset_from_registration = 4) AS week4_returned_players,
       week4_returned_players / cohort_players AS week_4_retention
FROM session_facts
GROUP BY title_id, registration_cohort_month
