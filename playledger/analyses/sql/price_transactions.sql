-- uses: clean_players
SELECT transaction_id, round(gross_amount_usd * storefront_fee_rate, 2)::DECIMAL(14, 2) AS list_fee_usd,
       (platform_fee_usd - list_fee_usd)::DECIMAL(14, 2) AS fee_gap_usd,
       coalesce(currency, 'USD') AS list_currency_code,
       round(gross_amount_usd * coalesce(per_dollar, 1), 2)::DECIMAL(18, 2) AS list_local_amount
FROM raw_transactions
LEFT JOIN raw_platforms USING (platform)
LEFT JOIN clean_players USING (player_id)
LEFT JOIN (
    VALUES ('BR', 'BRL', 5.10), ('DE', 'EUR', 0.92), ('GB', 'GBP', 0.79), ('JP', 'JPY', 150), ('KR', 'KRW', 1330)
) rates(country_code, currency, per_dollar) USING (country_code)
