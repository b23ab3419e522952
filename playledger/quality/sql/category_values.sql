-- Every value of a category column, and whether it is outside the column's list.
-- uses: clean_players, clean_sessions, clean_marketing
SELECT feed, column_name, value, value NOT IN allowed AS is_bad
FROM (
    SELECT 'raw_platforms', 'platform_family', platform_family, ['pc', 'console', 'mobile'] FROM raw_platforms
    UNION ALL SELECT 'raw_titles', 'monetization_model', monetization_model,
        ['premium', 'f2p', 'premium_plus_dlc'] FROM raw_titles
    UNION ALL SELECT 'raw_skus', 'sku_category', sku_category,
        ['cosmetic', 'currency_pack', 'expansion', 'battle_pass'] FROM raw_skus
    UNION ALL SELECT 'raw_players', 'acquisition_channel', acquisition_channel,
        ['organic', 'paid_social', 'influencer', 'store_featured', 'cross_promo'] FROM clean_players
    UNION ALL SELECT 'raw_players', 'account_status', account_status,
        ['active', 'dormant', 'churned', 'banned'] FROM raw_players
    UNION ALL SELECT 'raw_marketing_spend', 'channel', channel,
        ['paid_social', 'influencer', 'store_featured', 'cross_promo'] FROM clean_marketing
    UNION ALL SELECT 'raw_releases', 'release_type', release_type,
        ['major', 'minor', 'hotfix', 'content_drop', 'event'] FROM raw_releases
    UNION ALL SELECT 'raw_play_sessions', 'network_type', network_type,
        ['wifi', 'cellular', 'ethernet'] FROM clean_sessions
    UNION ALL SELECT 'raw_transactions', 'transaction_type', transaction_type,
        ['premium_purchase', 'iap', 'season_pass', 'dlc', 'refund', 'chargeback'] FROM raw_transactions
    UNION ALL SELECT 'raw_transactions', 'payment_method', payment_method,
        ['card', 'paypal', 'apple_pay', 'google_play', 'platform_wallet'] FROM raw_transactions
    UNION ALL SELECT 'raw_reviews', 'rating', rating::TEXT, ['1', '2', '3', '4', '5'] FROM raw_reviews
) categories(feed, column_name, value, allowed)
