-- uses: clean_sessions
SELECT session_id, title_id, derived_version, if(was_backfilled, derived_version, reported) AS app_version,
       was_backfilled
FROM (
    SELECT session_id, title_id, app_version AS reported, coalesce(trim(app_version, ' '), '') = '' AS was_backfilled,
           coalesce(
               (SELECT last(app_version ORDER BY released_at, release_id) FROM raw_releases r
                WHERE r.title_id = s.title_id AND r.app_version IS NOT NULL AND released_at::DATE <= s.day),
               (SELECT first(app_version ORDER BY released_at, release_id) FROM raw_releases r
                WHERE r.title_id = s.title_id AND r.app_version IS NOT NULL),
               '1.0.0') AS derived_version
    FROM (SELECT *, session_start_at::DATE AS day FROM clean_sessions) s
)
