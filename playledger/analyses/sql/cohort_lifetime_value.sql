-- uses: clean_players, transaction_facts
WITH member_months AS (
    SELECT player_id, acquisition_channel, date_trunc('month', registered_at)::DATE AS cohort,
           unnest(generate_series(0, date_diff('month', registered_at, DATE '2026-08-01'))) AS month_offset
    FROM clean_players
), payments AS (
    SELECT player_id, net_amount_usd, greatest(date_diff('month', registered_at, transaction_at), 0) AS paid_in
    FROM transaction_facts JOIN raw_players USING (player_id)
)
SELECT cohort AS registration_cohort_month, acquisition_channel, month_offset,
       count(DISTINCT m.player_id) AS cohort_size,
       coalesce(sum(net_amount_usd) FILTER (paid_in = month_offset), 0)::DECIMAL(22, 2) AS net_revenue_usd,
       coalesce(sum(net_amount_usd), 0)::DECIMAL(22, 2) AS cumulative_net_usd,
       cumulative_net_usd::DOUBLE / cohort_size AS value_per_player,
       count(DISTINCT m.player_id) FILTER (net_amount_usd > 0) AS cumulative_payers
FROM member_months m LEFT JOIN payments p ON p.player_id = m.player_id AND paid_in <= month_offset
GROUP BY 1, 2, 3
