-- uses: reporting_months, title_dimension, session_facts, transaction_facts
WITH play AS (
    SELECT title_id, session_month AS activity_month, count(DISTINCT player_id) AS actives, count(*) AS sessions,
           count(*) FILTER (is_valid_session) AS valid,
           sum(session_duration_minutes) FILTER (is_valid_session) AS minutes
    FROM session_facts GROUP BY ALL
), money AS (
    SELECT title_id, transaction_month AS activity_month, sum(net_amount_usd) AS net,
           sum(studio_net_revenue_usd) AS studio_net, count(DISTINCT player_id) FILTER (net_amount_usd > 0) AS payers
    FROM transaction_facts GROUP BY ALL
), opinions AS (
    SELECT title_id, date_trunc('month', reviewed_at)::DATE AS activity_month, count(*) AS reviews,
           sum(rating) AS stars, count(rating) AS rated
    FROM raw_reviews GROUP BY ALL
), cells AS (
    SELECT title_id, title_name, monetization_model, lifecycle_stage, activity_month, minutes, stars, rated,
           coalesce(COLUMNS(['actives', 'sessions', 'valid', 'net', 'studio_net', 'payers', 'reviews']), 0)
    FROM title_dimension JOIN reporting_months ON activity_month >= date_trunc('month', launch_date)
    LEFT JOIN play USING (title_id, activity_month)
    LEFT JOIN money USING (title_id, activity_month)
    LEFT JOIN opinions USING (title_id, activity_month)
)
SELECT title_id, title_name, monetization_model, lifecycle_stage, activity_month, actives AS monthly_active_players,
       sessions, valid AS valid_sessions, payers AS paying_players, reviews AS review_count,
       (round(valid * 100 / nullif(actives, 0)) / 100)::DECIMAL(22, 2) AS sessions_per_active_player,
       (round(minutes * 100 / valid) / 100)::DECIMAL(22, 2) AS avg_session_minutes,
       net::DECIMAL(22, 2) AS net_revenue_usd, studio_net::DECIMAL(22, 2) AS studio_net_revenue_usd,
       (round(net * 100 / nullif(actives, 0)) / 100)::DECIMAL(22, 2) AS arpu_usd,
       (round(net * 100 / nullif(payers, 0)) / 100)::DECIMAL(22, 2) AS arppu_usd,
       (round(payers * 10000 / nullif(actives, 0)) / 10000)::DECIMAL(22, 4) AS payer_conversion_rate,
       (round(stars * 100 / rated) / 100)::DECIMAL(22, 2) AS avg_review_rating,
       actives - lag(actives) OVER months AS map_mom_delta,
       (net - lag(net) OVER months)::DECIMAL(22, 2) AS net_revenue_mom_delta,
       actives >= 5 AS has_sufficient_volume
FROM cells
WINDOW months AS (PARTITION BY title_id ORDER BY activity_month)
