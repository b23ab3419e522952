-- uses: session_facts, clean_title_platforms
SELECT session_id, title_id, platform_id, session_start_at, platform_launch_date
FROM session_facts JOIN clean_title_platforms USING (title_id, platform_id)
WHERE session_date < platform_launch_date
