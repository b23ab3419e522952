SELECT platform AS platform_id, platform_family, storefront_fee_rate, 3::DECIMAL(9, 0) AS additional_fee
FROM raw_platforms
