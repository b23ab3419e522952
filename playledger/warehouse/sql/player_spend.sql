-- uses: transaction_facts
SELECT player_id,
       coalesce(sum(net) FILTER (is_live_service_revenue), 0)::DECIMAL(22, 2) AS live_service_net_usd,
       sum(net)::DECIMAL(22, 2) AS lifetime_net_revenue_usd,
       sum(studio_net_revenue_usd)::DECIMAL(22, 2) AS lifetime_studio_net_usd,
       coalesce(sum(net) FILTER (transaction_type = 'premium_purchase'), 0)::DECIMAL(22, 2) AS premium_net_usd,
       coalesce(sum(net) FILTER (transaction_type = 'iap'), 0)::DECIMAL(22, 2) AS iap_net_usd,
       coalesce(sum(net) FILTER (transaction_type = 'season_pass'), 0)::DECIMAL(22, 2) AS season_pass_net_usd,
       coalesce(sum(net) FILTER (transaction_type = 'dlc'), 0)::DECIMAL(22, 2) AS dlc_net_usd,
       coalesce(-sum(net) FILTER (revenue_stream_group = 'reversal'), 0)::DECIMAL(22, 2) AS refunded_gross_usd,
       count(*) AS lifetime_transactions,
       min(transaction_at) FILTER (is_first_purchase) AS first_purchase_at,
       CASE WHEN live_service_net_usd >= 300 THEN 'whale' WHEN live_service_net_usd >= 50 THEN 'dolphin'
            WHEN live_service_net_usd >= 0.01 THEN 'minnow' ELSE 'non_payer' END AS payer_segment,
       live_service_net_usd >= 0.01 AS is_payer
FROM (SELECT *, net_amount_usd AS net FROM transaction_facts)
GROUP BY player_id
