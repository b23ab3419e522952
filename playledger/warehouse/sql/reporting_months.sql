SELECT m::DATE AS activity_month FROM generate_series(DATE '2025-08-01', DATE '2026-08-01', INTERVAL 1 MONTH) months(m)
