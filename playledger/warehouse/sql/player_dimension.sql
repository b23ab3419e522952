-- uses: clean_players, clean_titles, player_activity, player_spend
SELECT p.player_id, registered_at, country_code, platform_registered_on_id, acquisition_channel,
       acquisition_campaign_id, birth_year, marketing_opt_in, account_status, last_login_at, first_session_at,
       last_session_at, DATE '2026-08-05' - last_session_at::DATE AS days_since_last_session, favorite_title_id,
       (SELECT title_name FROM clean_titles WHERE title_id = favorite_title_id) AS favorite_title_name,
       primary_platform_id, first_purchase_at,
       date_trunc('month', registered_at)::DATE AS registration_cohort_month, 2026 - birth_year AS age_years,
       coalesce(a.lifetime_sessions, 0) AS lifetime_sessions,
       coalesce(a.lifetime_valid_sessions, 0) AS lifetime_valid_sessions,
       coalesce(a.lifetime_play_minutes, 0)::DECIMAL(22, 2) AS lifetime_play_minutes,
       coalesce(a.distinct_titles_played, 0) AS distinct_titles_played,
       coalesce(s.live_service_net_usd, 0)::DECIMAL(22, 2) AS live_service_net_usd,
       coalesce(s.lifetime_net_revenue_usd, 0)::DECIMAL(22, 2) AS lifetime_net_revenue_usd,
       coalesce(s.lifetime_studio_net_usd, 0)::DECIMAL(22, 2) AS lifetime_studio_net_usd,
       coalesce(s.payer_segment, 'non_payer') AS payer_segment, s.is_payer IS TRUE AS is_payer,
       (days_since_last_session <= 30) IS NOT TRUE AS is_churned
FROM clean_players p LEFT JOIN player_activity a USING (player_id) LEFT JOIN player_spend s USING (player_id)
