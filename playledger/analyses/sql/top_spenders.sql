-- uses: player_dimension
SELECT row_number() OVER (ORDER BY p.live_service_net_usd DESC, player_id) AS spender_rank,
       player_id, payer_segment, try_cast(p.live_service_net_usd AS DECIMAL(12, 2)) AS live_service_net_usd,
       try_cast(p.lifetime_net_revenue_usd AS DECIMAL(12, 2)) AS lifetime_net_revenue_usd
FROM player_dimension p
QUALIFY spender_rank <= 10
