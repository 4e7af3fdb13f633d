-- Distinct single-space words numbered from 1 in code-point order.
WITH words AS (
    SELECT DISTINCT unnest(
        CASE
            WHEN sentence = '' THEN ['']
            WHEN rtrim(sentence, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(sentence, ' '), ' ')
        END) AS word
    FROM docs
    WHERE sentence IS NOT NULL
)
SELECT word, (row_number() OVER (ORDER BY word))::INTEGER AS "index"
FROM words
