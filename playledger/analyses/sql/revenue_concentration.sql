-- uses: transaction_facts, player_dimension, top_spenders
SELECT section, label, players, net::DECIMAL(22, 2) AS net_usd,
       net::DOUBLE / nullif(if(section = 'type', (SELECT sum(net_amount_usd) FROM transaction_facts),
                               (SELECT sum(live_service_net_usd) FROM player_dimension)), 0) AS net_share
FROM (
    SELECT 'type', transaction_type, count(DISTINCT player_id), sum(net_amount_usd) FROM transaction_facts GROUP BY ALL
    UNION ALL SELECT 'segment', payer_segment, count(*), sum(live_service_net_usd) FROM player_dimension GROUP BY ALL
    UNION ALL SELECT 'top_player', player_id, 1, live_service_net_usd FROM top_spenders WHERE spender_rank = 1
) sections(section, label, players, net)
