-- uses: session_facts
SELECT title_id, release_id_in_effect, platform_id, device_model, count(*) AS sessions,
       count(*) FILTER (crashed_flag) AS crashes, count(DISTINCT player_id) FILTER (crashed_flag) AS crashed_players,
       crashes / sessions AS crash_rate,
       sum(crashes) OVER of_release / sum(sessions) OVER of_release AS release_crash_rate,
       count(*) FILTER (
           app_version <> release_version_in_effect
           AND trim(app_version, ' ') <> '' AND trim(release_version_in_effect, ' ') <> ''
       ) AS other_version_sessions
FROM session_facts
GROUP BY 1, 2, 3, 4
WINDOW of_release AS (PARTITION BY title_id, release_id_in_effect)
