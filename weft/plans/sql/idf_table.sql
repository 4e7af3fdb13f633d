-- ln(floor(N / df)) per word: N all rows, df rows containing the word.
WITH rows_ AS (
    SELECT row_number() OVER () AS rid,
           CASE
               WHEN sentence = '' THEN ['']
               WHEN rtrim(sentence, ' ') = '' THEN []::VARCHAR[]
               ELSE string_split(rtrim(sentence, ' '), ' ')
           END AS w
    FROM docs
),
total AS (SELECT count(*) AS n FROM docs),
df AS (
    SELECT word, count(DISTINCT rid) AS df
    FROM (SELECT rid, unnest(w) AS word FROM rows_)
    GROUP BY word
)
SELECT word, ln((n // df)::DOUBLE) AS idf
FROM df, total
