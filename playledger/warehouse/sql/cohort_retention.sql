-- uses: clean_players, session_facts
SELECT *, registration_cohort_month + to_weeks(week_offset::INT) <= '2026-08-05' AS is_observable,
       if(is_observable, round(retained_players * 10000 / cohort_size) / 10000, NULL)::DECIMAL(5, 4) AS retention_rate
FROM (
    SELECT date_trunc('month', registered_at)::DATE AS registration_cohort_month, acquisition_channel, week_offset,
           count(*) AS cohort_size,
           count(*) FILTER (acquisition_channel IS NOT NULL AND EXISTS (
               FROM session_facts s WHERE s.player_id = p.player_id AND week_offset_from_registration = week_offset
           )) AS retained_players
    FROM (SELECT *, unnest(range(9)) AS week_offset FROM clean_players) p
    GROUP BY 1, 2, 3
)
