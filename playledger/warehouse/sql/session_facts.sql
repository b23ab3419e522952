-- uses: clean_sessions
SELECT s.session_id, s.player_id, s.title_id, s.platform_id, r.release_id AS release_id_in_effect,
       s.session_start_at, s.session_end_at,
       s.session_start_at::DATE AS session_date,
       date_trunc('month', s.session_start_at)::DATE AS session_month,
       date_trunc('week', s.session_start_at)::DATE AS session_week,
       s.duration_seconds,
       try_cast(s.duration_seconds / 60 AS DECIMAL(12, 2)) AS session_duration_minutes,
       coalesce(s.duration_seconds BETWEEN 1 AND 21600, false) AS is_valid_session,
       s.levels_completed, s.crashed_flag, s.network_type, s.device_model, s.app_version,
       r.app_version AS release_version_in_effect, s.country_code,
       date_trunc('month', p.registered_at)::DATE AS registration_cohort_month,
       floor((session_date - p.registered_at::DATE) / 7)::BIGINT AS week_offset_from_registration,
       isodow(session_date) > 5 AS is_weekend_session
FROM clean_sessions s
JOIN raw_players p USING (player_id)
ASOF LEFT JOIN (
    SELECT DISTINCT ON (title_id, released_at) * FROM raw_releases ORDER BY title_id, released_at, release_id DESC
) r ON s.title_id = r.title_id AND s.session_start_at >= r.released_at
