-- uses: session_facts, player_dimension
SELECT title_id, acquisition_channel, count(*) AS players, count(*) FILTER (is_payer) AS payers,
       count(*) FILTER (is_churned) AS churned_players, sum(played)::BIGINT AS sessions,
       sum(lifetime_net_revenue_usd)::DECIMAL(32, 2) AS audience_net_revenue_usd
FROM (SELECT player_id, title_id, count(*) AS played FROM session_facts GROUP BY ALL)
JOIN player_dimension USING (player_id)
GROUP BY ALL
