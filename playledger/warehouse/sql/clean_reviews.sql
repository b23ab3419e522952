SELECT * RENAME (platform AS platform_id) FROM raw_reviews
