-- uses: reporting_months, title_dimension, session_facts, transaction_facts
SELECT activity_month,
       (SELECT count(*) FROM title_dimension) AS titles_total,
       (SELECT count(*) FROM title_dimension WHERE lifecycle_stage = 'launch_window') AS titles_in_launch,
       (SELECT count(*) FROM title_dimension WHERE lifecycle_stage = 'declining') AS titles_declining,
       (SELECT count(*) FROM title_dimension WHERE lifecycle_stage = 'sunset_candidate') AS titles_sunset_candidate,
       actives AS monthly_active_players, sessions, signups AS new_registrations,
       net::DECIMAL(22, 2) AS net_revenue_usd,
       coalesce(studio_net, 0)::DECIMAL(22, 2) AS studio_net_revenue_usd,
       coalesce(premium, 0)::DECIMAL(22, 2) AS net_revenue_premium_usd,
       coalesce(iap, 0)::DECIMAL(22, 2) AS net_revenue_iap_usd,
       coalesce(passes, 0)::DECIMAL(22, 2) AS net_revenue_season_pass_usd,
       coalesce(dlc, 0)::DECIMAL(22, 2) AS net_revenue_dlc_usd,
       coalesce(reversed, 0)::DECIMAL(22, 2) AS refunds_chargebacks_usd,
       payers AS paying_players,
       (round(payers * 10000 / nullif(actives, 0)) / 10000)::DECIMAL(22, 4) AS payer_conversion_rate,
       (round(net * 100 / nullif(actives, 0)) / 100)::DECIMAL(22, 2) AS arpu_usd,
       (round(top_title * 1000000 / nullif(net * 100, 0)) / 10000)::DECIMAL(22, 4) AS top_title_revenue_share,
       (round(top_player * 1000000 / nullif(net * 100, 0)) / 10000)::DECIMAL(22, 4) AS top_player_revenue_share,
       spend::DECIMAL(22, 2) AS marketing_spend_usd, installs::BIGINT AS marketing_installs,
       (round(spend * 100 / nullif(signups, 0)) / 100)::DECIMAL(22, 2) AS blended_cac_usd
FROM reporting_months,
LATERAL (
    SELECT count(DISTINCT player_id) AS actives, count(*) AS sessions
    FROM session_facts WHERE session_month = activity_month
),
LATERAL (SELECT count(*) AS signups FROM raw_players WHERE date_trunc('month', registered_at) = activity_month),
LATERAL (
    SELECT coalesce(sum(amount), 0) AS net, sum(studio_net_revenue_usd) AS studio_net,
           sum(amount) FILTER (transaction_type = 'premium_purchase') AS premium,
           sum(amount) FILTER (transaction_type = 'iap') AS iap,
           sum(amount) FILTER (transaction_type = 'season_pass') AS passes,
           sum(amount) FILTER (transaction_type = 'dlc') AS dlc,
           sum(amount) FILTER (revenue_stream_group = 'reversal') AS reversed,
           count(DISTINCT player_id) FILTER (amount > 0) AS payers,
           max(of_title) AS top_title, max(of_player) AS top_player
    FROM (
        SELECT *, net_amount_usd AS amount,
               sum(net_amount_usd) OVER (PARTITION BY transaction_month, title_id) AS of_title,
               sum(net_amount_usd) OVER (PARTITION BY transaction_month, player_id) AS of_player
        FROM transaction_facts
    )
    WHERE transaction_month = activity_month
),
LATERAL (
    SELECT coalesce(sum(spend_usd), 0) AS spend, coalesce(sum(installs), 0) AS installs
    FROM raw_marketing_spend WHERE date_trunc('month', week_start_date) = activity_month
)
