-- uses: engagement_metrics_by_grain, revenue_metrics_by_grain
SELECT coalesce(e.grain, r.grain) AS grain, coalesce(e.period_start, r.period_start) AS period_start,
       coalesce(e.title_id, r.title_id) AS title_id, monthly_active_players, session_count, week_4_retention,
       paying_players, net_revenue, paying_players / monthly_active_players AS payer_conversion_rate
FROM engagement_metrics_by_grain e
FULL JOIN revenue_metrics_by_grain r
  ON e.grain = r.grain AND e.period_start = r.period_start AND e.title_id IS NOT DISTINCT FROM r.title_id
WHERE coalesce(e.grain, r.grain) IN ('week', 'month')
