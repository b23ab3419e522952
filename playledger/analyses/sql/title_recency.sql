-- uses: title_dimension
SELECT row_number() OVER (ORDER BY lifetime_sessions DESC, title_id) AS list_position,
       title_id, title_name, lifecycle_stage, lifetime_sessions, days_since_last_session
FROM title_dimension
