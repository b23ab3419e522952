-- uses: clean_sessions
SELECT player_id, coalesce(max(session_start_at), registered_at) AS derived_last_login_at,
       floor(epoch(TIMESTAMP '2026-08-05 06:00:00' - derived_last_login_at) / 86400)::BIGINT AS idle_days,
       account_status AS source_status,
       CASE WHEN account_status = 'banned' THEN 'banned' WHEN idle_days <= 30 THEN 'active'
            WHEN idle_days <= 90 THEN 'dormant' ELSE 'churned' END AS derived_status
FROM raw_players LEFT JOIN clean_sessions USING (player_id)
GROUP BY player_id, registered_at, account_status
