-- uses: session_facts, transaction_facts
SELECT transaction_id, t.player_id, t.title_id, session_id,
       date_sub('second', session_start_at, transaction_at) AS seconds_since_start,
       coalesce(so_far, 0) AS sessions_so_far, coalesce(session_end_at > transaction_at, false) AS is_during_session
FROM transaction_facts t
ASOF LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY player_id, title_id ORDER BY session_start_at) AS so_far
    FROM session_facts
    QUALIFY session_id = max(session_id) OVER (PARTITION BY player_id, title_id, session_start_at)
) s ON t.player_id = s.player_id AND t.title_id = s.title_id AND transaction_at >= session_start_at
WHERE transaction_type IN ('iap', 'season_pass', 'dlc')
