SELECT player_id, _loaded_at AS valid_from,
       lead(_loaded_at) OVER (PARTITION BY player_id ORDER BY _loaded_at) AS valid_to,
       account_status, last_login_at, md5(player_id || '|' || _loaded_at) AS version_id
FROM (
    FROM raw_player_extracts
    WINDOW extracts AS (PARTITION BY player_id ORDER BY _loaded_at)
    QUALIFY row_number() OVER extracts = 1 OR account_status IS DISTINCT FROM lag(account_status) OVER extracts
)
