-- uses: cohort_retention
SELECT acquisition_channel, week_offset, sum(c.retained_players)::BIGINT AS retained_players,
       sum(cohort_size)::BIGINT AS cohort_players,
       (round(sum(c.retained_players) * 1000 / sum(cohort_size)) / 1000)::DECIMAL(4, 3) AS retention_rate
FROM cohort_retention c
WHERE is_observable AND week_offset IN (1, 2, 4)
GROUP BY ALL
