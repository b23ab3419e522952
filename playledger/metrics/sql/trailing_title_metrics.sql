-- uses: session_facts, transaction_facts
WITH activity AS (
    SELECT session_date AS day, title_id, player_id AS player, 1 AS sessions FROM session_facts
    UNION ALL BY NAME
    SELECT transaction_date AS day, title_id, if(net_amount_usd > 0, player_id, NULL) AS payer, 1 AS transactions,
           net_amount_usd
    FROM transaction_facts
), windows AS (
    SELECT *, day + unnest(range(window_days))::INTEGER AS window_end
    FROM (SELECT *, unnest([7, 28]) AS window_days FROM activity)
)
SELECT window_days, window_end, title_id,
       if(count(sessions) > 0, count(DISTINCT player), NULL) AS active_players, sum(sessions)::BIGINT AS session_count,
       if(count(transactions) > 0, count(DISTINCT payer), NULL) AS paying_players,
       sum(net_amount_usd)::DECIMAL(22, 2) AS net_revenue,
       paying_players / nullif(active_players, 0) AS payer_conversion_rate
FROM windows
GROUP BY window_days, window_end, title_id
