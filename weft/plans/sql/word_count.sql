-- Occurrences of each single-space separated word over all document rows.
-- Splitting keeps leading and inner empty words and drops trailing ones.
WITH words AS (
    SELECT CASE
               WHEN sentence = '' THEN ['']
               WHEN rtrim(sentence, ' ') = '' THEN []::VARCHAR[]
               ELSE string_split(rtrim(sentence, ' '), ' ')
           END AS w
    FROM docs
    WHERE sentence IS NOT NULL
)
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(w) AS word FROM words)
GROUP BY word
