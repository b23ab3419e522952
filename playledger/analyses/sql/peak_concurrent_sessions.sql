-- uses: session_facts
WITH moments AS (
    SELECT title_id, unnest([session_start_at, ends, date_trunc('day', ends)]) AS moment, unnest([1, -1, 0]) AS change
    FROM (SELECT *, session_start_at + to_seconds(duration_seconds) AS ends FROM session_facts WHERE is_valid_session)
)
SELECT title_id, moment::DATE AS date_day, max(running)::BIGINT AS peak_sessions,
       first(moment ORDER BY running DESC, moment) AS peak_at
FROM (SELECT *, sum(change) OVER (PARTITION BY title_id ORDER BY moment) AS running FROM moments)
WHERE running > 0
GROUP BY 1, 2
