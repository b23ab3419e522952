-- Every line of every document, and whether it goes as too frequent in its source. Lines are compared as texts.
WITH texts AS (
    SELECT doc_id, source, string_split(coalesce(text, ''), chr(10)) AS lines,
           count(*) OVER (PARTITION BY source) AS host_size
    FROM documents
), lines AS (
    SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT doc_id, source, host_size, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM texts)
)
SELECT *, count(DISTINCT doc_id) OVER (
              PARTITION BY source, regexp_replace(lower(array_to_string(words, ' ')), '[0-9]+', '0', 'g')) AS holders,
       len(words) > 0 AND (holders > 10 OR (holders >= 3 AND 2 * holders > host_size)) AS goes
FROM lines
