SELECT transaction_id, player_id, title_id, transaction_type, currency_code, payment_method,
       platform AS platform_id, t.transaction_at AS transaction_at_local, gross_amount_usd, platform_fee_usd,
       local_amount, is_first_purchase, _loaded_at AS loaded_at,
       -- DuckDB reads the repeated autumn hour as its later moment; coming from an hour before gives the earlier.
       least(timezone('UTC', timezone('America/New_York', t.transaction_at)),
             timezone('UTC', timezone('America/New_York', t.transaction_at - INTERVAL 1 HOUR)) + INTERVAL 1 HOUR
       ) AS transaction_at,
       -gross_amount_usd AS gross_amount_usd_signed,
       nullif(trim(sku_id, ' '), '') AS sku_id
FROM raw_transactions t
