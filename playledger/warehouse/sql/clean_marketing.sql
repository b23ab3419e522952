SELECT * REPLACE (replace(lower(trim(channel, ' ')), ' ', '_') AS channel) FROM raw_marketing_spend
