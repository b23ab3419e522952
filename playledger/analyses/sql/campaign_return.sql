-- uses: clean_players, session_facts, transaction_facts
SELECT *, spend_usd::DOUBLE / nullif(acquired_players, 0) AS cost_per_player,
       net_revenue_usd::DOUBLE / nullif(spend_usd, 0) AS return_on_spend
FROM (
    SELECT campaign_id, coalesce(sum(spend_usd), 0)::DECIMAL(22, 2) AS spend_usd FROM raw_marketing_spend GROUP BY ALL
),
LATERAL (SELECT count(*) AS acquired_players FROM clean_players WHERE acquisition_campaign_id = campaign_id),
LATERAL (
    SELECT count(DISTINCT player_id) AS week4_players FROM clean_players JOIN session_facts USING (player_id)
    WHERE acquisition_campaign_id = campaign_id AND week_offset_from_registration = 4
),
LATERAL (
    SELECT count(DISTINCT player_id) FILTER (net_amount_usd > 0) AS paying_players,
           coalesce(sum(net_amount_usd), 0)::DECIMAL(22, 2) AS net_revenue_usd
    FROM clean_players JOIN transaction_facts USING (player_id) WHERE acquisition_campaign_id = campaign_id
)
