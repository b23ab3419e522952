-- Counts every phrase of up to five words, and holds each candidate against every longer one.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest(range(1, 6)) AS size FROM pieces
), counts AS (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i : i + size - 1])) AS words
          FROM worded)
    GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang
), candidates AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM counts WHERE len(words) > 1 AND f >= 100
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidates c
    WHERE NOT EXISTS (
        SELECT 1 FROM candidates longer
        WHERE longer.lang = c.lang AND longer.a >= c.a AND len(longer.words) > len(c.words)
          AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))
), weakest AS (
    SELECT c.lang, phrase, a, head.f AS l, tail.f AS r, n,
           (1000::HUGEINT * a * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    JOIN totals ON totals.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM weakest
QUALIFY rank <= 2000
