SELECT session_id, player_id, title_id, platform AS platform_id, session_start_at, session_end_at,
       duration_seconds, device_model, app_version, levels_completed, crashed_flag, network_type,
       _loaded_at AS loaded_at, nullif(upper(trim(country_code, ' ')), '') AS country_code
FROM (SELECT DISTINCT ON (session_id) * FROM raw_play_sessions ORDER BY session_id, _loaded_at, session_start_at)
