WITH RECURSIVE statuses AS (
    SELECT unnest(['active', 'dormant', 'churned', 'banned']) AS status
), pairs AS (
    SELECT account_status AS a, lead(account_status) OVER (PARTITION BY player_id ORDER BY _loaded_at) AS b
    FROM raw_player_extracts
), observed AS (
    SELECT a, b, count(*) / sum(count(*)) OVER (PARTITION BY a) AS rate
    FROM pairs WHERE a IN (FROM statuses) AND b IN (FROM statuses) GROUP BY a, b
), rates AS (
    FROM observed UNION ALL SELECT status, status, 1 FROM statuses ANTI JOIN observed ON a = status
), steps(step_number, account_status, expected_accounts) AS (
    SELECT 0::BIGINT, status, count(player_id)::DOUBLE
    FROM statuses
    LEFT JOIN (FROM raw_player_extracts QUALIFY _loaded_at = max(_loaded_at) OVER ()) ON account_status = status
    GROUP BY status
    UNION ALL
    SELECT step_number + 1, status, sum(expected_accounts * if(b = status, rate, 0))
    FROM (SELECT *, unnest((SELECT list(status) FROM statuses)) AS status FROM steps JOIN rates ON a = account_status)
    WHERE step_number < 12
    GROUP BY step_number, status
)
FROM steps
