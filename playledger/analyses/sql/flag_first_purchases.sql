SELECT transaction_id, player_id,
       transaction_id IN (
           SELECT first(transaction_id ORDER BY transaction_at, transaction_id) FROM raw_transactions
           WHERE transaction_type IN ('premium_purchase', 'iap', 'season_pass', 'dlc') GROUP BY player_id
       ) AS is_first_purchase,
       t.is_first_purchase AS source_flag
FROM raw_transactions t
