-- uses: session_facts
WITH sides AS (
    SELECT release_id, side, count(session_id) AS sessions, count(DISTINCT player_id) AS players,
           count(*) FILTER (crashed_flag) AS crashes,
           (round(crashes * 10000 / nullif(sessions, 0)) / 10000)::DECIMAL(6, 4) AS crash_rate,
           (round(sum(session_duration_minutes * 100) FILTER (is_valid_session)
                  / count(*) FILTER (is_valid_session)) / 100)::DECIMAL(12, 2) AS minutes
    FROM (SELECT *, unnest([-1, 0]) AS side FROM raw_releases) r
    LEFT JOIN session_facts s
        ON s.title_id = r.title_id
        AND session_start_at >= released_at + to_hours(240 * side)
        AND session_start_at < released_at + to_hours(240 * (side + 1))
    GROUP BY release_id, side
)
SELECT r.release_id, title_id, app_version, released_at, released_at::DATE AS released_date, release_type,
       is_rollback, dev_days_estimated, dev_days_actual, qa_bug_count,
       b.sessions AS sessions_10d_before, a.sessions AS sessions_10d_after,
       b.players AS active_players_10d_before, a.players AS active_players_10d_after,
       dev_days_actual - dev_days_estimated AS dev_days_variance,
       try_cast(round(dev_days_variance * 10000 / nullif(dev_days_estimated, 0)) / 10000 AS DECIMAL(9, 4))
           AS dev_days_variance_pct,
       dev_days_variance > 0 AS is_over_budget,
       a.sessions - b.sessions AS session_count_delta,
       b.crash_rate AS crash_rate_10d_before, a.crash_rate AS crash_rate_10d_after,
       b.minutes AS avg_minutes_10d_before, a.minutes AS avg_minutes_10d_after,
       a.sessions < b.sessions
           OR 20 * (a.crashes * greatest(b.sessions, 1) - b.crashes * greatest(a.sessions, 1))
              > greatest(a.sessions, 1) * greatest(b.sessions, 1) AS made_engagement_worse
FROM raw_releases r
JOIN sides b ON b.release_id = r.release_id AND b.side = -1
JOIN sides a ON a.release_id = r.release_id AND a.side = 0
