-- uses: reporting_months, session_facts
WITH players AS (
    SELECT title_id, player_id, activity_month, bool_or(session_month = activity_month) AS now,
           bool_or(session_month = activity_month - INTERVAL 1 MONTH) AS last_month,
           bool_or(session_month < activity_month) AS earlier
    FROM (SELECT *, unnest((SELECT list(activity_month) FROM reporting_months)) AS activity_month FROM session_facts)
    GROUP BY title_id, player_id, activity_month
)
SELECT title_id, activity_month, count(*) FILTER (now) AS active_players,
       count(*) FILTER (now AND NOT earlier) AS new_players,
       count(*) FILTER (now AND last_month) AS retained_players,
       count(*) FILTER (now AND earlier AND NOT last_month) AS returning_players,
       count(*) FILTER (last_month AND NOT now) AS lapsed_players
FROM players
GROUP BY ALL
