-- uses: calendar_dimension, session_facts, transaction_facts
SELECT * EXCLUDE (is_within_history_window)
FROM calendar_dimension,
LATERAL (
    SELECT count(DISTINCT player_id) AS active_players, count(*) AS session_count
    FROM session_facts WHERE session_date = date_day
),
LATERAL (
    SELECT count(DISTINCT player_id) FILTER (net_amount_usd > 0) AS paying_players,
           coalesce(sum(net_amount_usd), 0)::DECIMAL(22, 2) AS net_revenue
    FROM transaction_facts WHERE transaction_date = date_day
)
WHERE is_within_history_window
