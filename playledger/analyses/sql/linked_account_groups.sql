-- uses: clean_players
WITH RECURSIVE traces AS (
    SELECT player_id, [email_address] AS trace FROM clean_players WHERE email_address <> ''
    UNION
    SELECT player_id, [leaderboard_id, score_value::TEXT, submitted_at::TEXT]
    FROM raw_high_scores SEMI JOIN raw_players USING (player_id)
    WHERE flagged_for_cheating AND leaderboard_id IS NOT NULL AND score_value IS NOT NULL AND submitted_at IS NOT NULL
), links AS (
    SELECT a.player_id, b.player_id AS other FROM traces a JOIN traces b USING (trace) WHERE a.player_id <> b.player_id
), reach AS (
    FROM links
    UNION
    SELECT r.player_id, l.other FROM reach r JOIN links l ON l.player_id = r.other
)
SELECT r.player_id, min(other) AS group_id, count(*) AS group_size,
       count(*) FILTER (account_status = 'banned') AS banned_accounts
FROM reach r JOIN raw_players p ON p.player_id = other
GROUP BY ALL
