-- uses: transaction_facts
SELECT r.transaction_id AS reversal_id, s.transaction_id AS sale_id, s.transaction_month AS sale_month,
       date_sub('second', s.transaction_at, r.transaction_at) AS seconds_to_reversal,
       s.transaction_id IS NOT NULL
           AND row_number() OVER (PARTITION BY s.transaction_id ORDER BY r.transaction_at, r.transaction_id) > 1
           AS is_repeat
FROM (FROM transaction_facts WHERE revenue_stream_group = 'reversal') r
ASOF LEFT JOIN (
    SELECT player_id, title_id, gross_amount_usd, sku_id, transaction_at, transaction_month,
           max(transaction_id) AS transaction_id
    FROM transaction_facts WHERE revenue_stream_group IS DISTINCT FROM 'reversal' GROUP BY ALL
) s ON r.player_id = s.player_id AND r.title_id = s.title_id AND r.gross_amount_usd = s.gross_amount_usd
    AND coalesce(r.sku_id, '') = coalesce(s.sku_id, '') AND r.transaction_at >= s.transaction_at
