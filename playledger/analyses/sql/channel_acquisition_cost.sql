-- uses: clean_marketing, clean_players
SELECT *, ad_clicks / nullif(impressions, 0) AS click_rate, installs / nullif(ad_clicks, 0) AS install_rate,
       spend_usd::DOUBLE / nullif(installs, 0) AS cost_per_install,
       spend_usd::DOUBLE / nullif(registrations, 0) AS cost_per_registration
FROM (
    SELECT coalesce(channel, acquisition_channel) AS channel, coalesce(s.month, r.month)::DATE AS activity_month,
           coalesce(spend, 0)::DECIMAL(22, 2) AS spend_usd, coalesce(shown, 0)::BIGINT AS impressions,
           coalesce(clicked, 0)::BIGINT AS ad_clicks, coalesce(installed, 0)::BIGINT AS installs,
           coalesce(registered, 0) AS registrations
    FROM (
        SELECT channel, date_trunc('month', week_start_date) AS month, sum(spend_usd) AS spend,
               sum(impressions) AS shown, sum(clicks) AS clicked, sum(installs) AS installed
        FROM clean_marketing GROUP BY ALL
    ) s
    FULL JOIN (
        SELECT acquisition_channel, date_trunc('month', registered_at) AS month, count(*) AS registered
        FROM clean_players GROUP BY ALL
    ) r ON channel IS NOT DISTINCT FROM acquisition_channel AND s.month = r.month
)
