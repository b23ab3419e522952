-- uses: clean_sessions, clean_transactions
SELECT feed, date_trunc('month', loaded)::DATE AS load_month, count(*) AS loaded_rows,
       count(*) FILTER (loaded - happened > 1) AS late_rows,
       count(*) FILTER (loaded - happened > 1 AND happened < date_trunc('month', loaded)) AS restating_rows,
       max(loaded - happened) AS longest_delay_days
FROM (
    SELECT 'raw_play_sessions', session_start_at::DATE, loaded_at::DATE FROM clean_sessions
    UNION ALL SELECT 'raw_transactions', transaction_at::DATE, loaded_at::DATE FROM clean_transactions
    UNION ALL SELECT 'raw_high_scores', submitted_at::DATE, _loaded_at::DATE FROM raw_high_scores
) events(feed, happened, loaded)
GROUP BY 1, 2
