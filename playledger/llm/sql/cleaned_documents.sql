-- uses: judged_lines, quality_verdicts
SELECT doc_id, source, string_agg(line, chr(10) ORDER BY place) AS text
FROM judged_lines JOIN quality_verdicts USING (doc_id)
WHERE kept AND NOT goes
GROUP BY doc_id, source
