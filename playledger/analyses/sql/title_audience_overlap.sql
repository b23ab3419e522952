-- uses: session_facts
WITH audiences AS (
    SELECT title_id, player_id, min(session_start_at) AS began, count(*) OVER (PARTITION BY title_id) AS size
    FROM session_facts GROUP BY title_id, player_id
)
SELECT a.title_id AS title_a, b.title_id AS title_b, a.size AS players_a, b.size AS players_b,
       count(*) AS shared_players, count(*) / (a.size + b.size - count(*)) AS overlap_share,
       count(*) FILTER (a.began < b.began) AS a_first, count(*) FILTER (b.began < a.began) AS b_first
FROM audiences a JOIN audiences b ON a.player_id = b.player_id AND a.title_id < b.title_id
GROUP BY 1, 2, 3, 4
