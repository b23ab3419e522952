-- uses: player_dimension, transaction_facts
SELECT registration_cohort_month, acquisition_channel, count(*) AS registered,
       count(*) FILTER (lifetime_sessions > 0) AS played, count(*) FILTER (payments > 0) AS paid,
       count(*) FILTER (payments > 1) AS paid_again, avg(first_paid - registered_at::DATE) AS avg_days_to_first_payment
FROM player_dimension p,
LATERAL (
    SELECT count(*) AS payments, min(transaction_date) AS first_paid
    FROM transaction_facts t WHERE t.player_id = p.player_id AND net_amount_usd > 0 AND lifetime_sessions > 0
)
GROUP BY 1, 2
