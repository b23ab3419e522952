SELECT * RENAME (_loaded_at AS loaded_at) FROM raw_high_scores
