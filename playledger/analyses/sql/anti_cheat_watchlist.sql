-- uses: leaderboard_standings
SELECT player_id, count(*) FILTER (flagged) AS flagged_submissions, count(*) AS total_submissions,
       count(DISTINCT leaderboard_id) FILTER (flagged) AS flagged_boards,
       count(DISTINCT leaderboard_id) FILTER (flagged AND never_clean) AS flagged_only_boards,
       min(submitted_at) FILTER (flagged) AS first_flagged_at, max(submitted_at) FILTER (flagged) AS last_flagged_at,
       (SELECT min(rank_in_leaderboard) FROM leaderboard_standings l WHERE l.player_id = s.player_id)
           AS best_clean_rank,
       (SELECT account_status FROM raw_players p WHERE p.player_id = s.player_id) AS account_status
FROM (
    SELECT *, flagged_for_cheating AS flagged,
           bool_and(flagged_for_cheating) OVER (PARTITION BY player_id, leaderboard_id) AS never_clean
    FROM raw_high_scores
) s
GROUP BY player_id
HAVING flagged_submissions > 0
