-- uses: clean_players, clean_sessions
SELECT grouping(acquisition_channel) = 1 AS is_total, acquisition_channel, count(DISTINCT player_id) AS players,
       (round(count(DISTINCT player_id) FILTER (week = 1) * 1000 / greatest(players, 1)) / 10)::DECIMAL(4, 1)
           AS week1_pct,
       (round(count(DISTINCT player_id) FILTER (week = 2) * 1000 / greatest(players, 1)) / 10)::DECIMAL(4, 1)
           AS week2_pct,
       (round(count(DISTINCT player_id) FILTER (week = 4) * 1000 / greatest(players, 1)) / 10)::DECIMAL(4, 1)
           AS week4_pct
FROM (
    SELECT player_id, acquisition_channel, floor(epoch(session_start_at - registered_at) / (168 * 3600)) AS week
    FROM clean_players LEFT JOIN clean_sessions USING (player_id)
)
GROUP BY ROLLUP (acquisition_channel)
