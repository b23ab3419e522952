SELECT d::DATE AS date_day, year(d) AS year_number, quarter(d) AS quarter_number, month(d) AS month_number,
       strftime(d, '%b') AS month_name, day(d) AS day_of_month, isodow(d) AS day_of_week_iso,
       strftime(d, '%a') AS day_name, isodow(d) > 5 AS is_weekend, date_trunc('week', d)::DATE AS week_start_date,
       date_trunc('month', d)::DATE AS month_start_date, date_trunc('quarter', d)::DATE AS quarter_start_date,
       d <= '2026-08-05' AS is_within_history_window
FROM range(DATE '2025-08-01', DATE '2026-11-03', INTERVAL 1 DAY) days(d)
