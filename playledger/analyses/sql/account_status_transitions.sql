-- uses: account_status_history
SELECT date_trunc('month', a.valid_to)::DATE AS transition_month, a.account_status AS from_status,
       b.account_status AS to_status, count(*) AS transitions,
       avg(a.valid_to::DATE - a.valid_from::DATE) AS avg_days_in_status
FROM account_status_history a JOIN account_status_history b ON b.player_id = a.player_id AND b.valid_from = a.valid_to
GROUP BY ALL
