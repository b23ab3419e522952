-- uses: clean_sessions, clean_title_platforms
SELECT session_id, player_id, title_id, platform_id, session_start_at
FROM clean_sessions ANTI JOIN clean_title_platforms USING (title_id, platform_id)
