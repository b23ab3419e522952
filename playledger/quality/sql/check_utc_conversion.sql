-- uses: transaction_facts
SELECT date_trunc('month', transaction_at_local)::DATE AS local_month,
       date_diff('minute', transaction_at_local, transaction_at) AS shift_minutes,
       count(*) AS transactions,
       count(*) FILTER (transaction_date <> transaction_at_local::DATE) AS moved_day,
       count(*) FILTER (transaction_month <> date_trunc('month', transaction_at_local)) AS moved_month,
       count(*) FILTER (transaction_at <= transaction_at_local) AS violations
FROM transaction_facts
GROUP BY ALL
