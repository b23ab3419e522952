-- uses: clean_titles, title_activity
SELECT t.title_id, title_name, genre, sub_genre, monetization_model, is_live_service, launch_date,
       list_price_usd::DECIMAL(12, 2) AS list_price_usd, internal_team, engine, esrb_rating, sunset_date,
       DATE '2026-08-05' - launch_date AS days_since_launch,
       (SELECT min(platform_launch_date) FROM raw_title_platforms p WHERE p.title_id = t.title_id)
           AS earliest_platform_launch_date,
       first_session_at, last_session_at, days_since_last_session,
       (SELECT count(*) FROM raw_title_platforms p WHERE p.title_id = t.title_id) AS platform_count,
       CASE WHEN days_since_launch <= 90 THEN 'launch_window'
            WHEN days_since_launch <= 365 THEN 'growth'
            WHEN days_since_last_session IS NULL OR days_since_last_session > 60 THEN 'sunset_candidate'
            WHEN a.active_players_last_90d >= 5 THEN 'mature'
            ELSE 'declining' END AS lifecycle_stage,
       coalesce(a.lifetime_sessions, 0) AS lifetime_sessions, coalesce(a.lifetime_players, 0) AS lifetime_players,
       coalesce(a.sessions_last_60d, 0) AS sessions_last_60d,
       coalesce(a.active_players_last_90d, 0) AS active_players_last_90d,
       avg_review_rating, coalesce(a.review_count, 0) AS review_count, recommend_rate
FROM clean_titles t LEFT JOIN title_activity a USING (title_id)
