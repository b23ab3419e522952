-- uses: clean_transactions
SELECT transaction_id, player_id, title_id, platform_id, sku_id, transaction_at, transaction_at_local,
       transaction_at::DATE AS transaction_date, transaction_type, revenue_stream_group,
       coalesce(revenue_stream_group <> 'catalog', false) AS is_live_service_revenue,
       is_first_purchase, currency_code, payment_method, gross_amount_usd, platform_fee_usd,
       (gross_amount_usd * coalesce(sign, 1))::DECIMAL(12, 2) AS net_amount_usd,
       ((gross_amount_usd - platform_fee_usd) * coalesce(sign, 1))::DECIMAL(12, 2) AS studio_net_revenue_usd,
       date_trunc('month', transaction_at)::DATE AS transaction_month
FROM clean_transactions
LEFT JOIN (
    VALUES ('iap', 'live_service', 1), ('season_pass', 'live_service', 1),
           ('premium_purchase', 'catalog', 1), ('dlc', 'catalog', 1),
           ('refund', 'reversal', -1), ('chargeback', 'reversal', -1)
) types(transaction_type, revenue_stream_group, sign) USING (transaction_type)
