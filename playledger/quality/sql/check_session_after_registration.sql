-- uses: clean_sessions
SELECT session_id, player_id, session_start_at, registered_at
FROM clean_sessions JOIN raw_players USING (player_id)
WHERE session_start_at < registered_at
