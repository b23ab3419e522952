-- uses: judged_lines
-- Compares windows and lines as texts, without hashes.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), repeated AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
                 unnest(list_transform(range(1, len(words) - 6), lambda i: array_to_string(words[i : i + 7], ' '))) AS run
          FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM repeated)
    GROUP BY doc_id
), by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeats, count(*) FILTER (goes) AS gone,
           sum(len(words)) FILTER (NOT goes) AS words_left
    FROM judged_lines
    WHERE len(words) > 0
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(repeats, 0) AS n_dup_lines,
       coalesce(covered.n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND coalesce(words_left >= 20 AND 2 * words_left >= n_words, false) AS kept,
       coalesce(gone, 0) AS n_lines_removed, coalesce(words_left, 0)::BIGINT AS n_words_left
FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN by_line USING (doc_id)
