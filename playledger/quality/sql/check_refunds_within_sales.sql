SELECT title_id, coalesce(sum(gross_amount_usd) FILTER (NOT reverses), 0)::DECIMAL(22, 2) AS gross_sold,
       coalesce(sum(gross_amount_usd) FILTER (reverses), 0)::DECIMAL(22, 2) AS gross_refunded
FROM (SELECT *, transaction_type IN ('refund', 'chargeback') AS reverses FROM raw_transactions)
GROUP BY title_id
HAVING gross_refunded > gross_sold
