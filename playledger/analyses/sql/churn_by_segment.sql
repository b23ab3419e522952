-- uses: player_dimension
SELECT acquisition_channel, payer_segment, count(*) AS players, count(*) FILTER (is_churned) AS churned_players,
       count(*) FILTER (lifetime_sessions = 0) AS never_played,
       count(*) FILTER (is_churned AND account_status = 'active') AS churned_but_marked_active,
       churned_players / players AS churn_rate,
       coalesce(sum(live_service_net_usd) FILTER (is_churned), 0)::DECIMAL(22, 2) AS churned_live_service_usd
FROM player_dimension
GROUP BY 1, 2
