-- Per row with text, each distinct word in first-occurrence order weighted by
-- (count in the row) x ln(N / df) with exact division.
WITH rows_ AS (
    SELECT row_number() OVER () AS rid, doc_id, sentence,
           CASE
               WHEN sentence = '' THEN ['']
               WHEN rtrim(sentence, ' ') = '' THEN []::VARCHAR[]
               ELSE string_split(rtrim(sentence, ' '), ' ')
           END AS w
    FROM docs
),
total AS (SELECT count(*) AS n FROM docs),
tokens AS (SELECT rid, doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS pos FROM rows_),
per_row AS (SELECT rid, doc_id, word, min(pos) AS pos, count(*) AS tf FROM tokens GROUP BY rid, doc_id, word),
df AS (SELECT word, count(*) AS df FROM per_row GROUP BY word),
weights AS (
    SELECT p.rid, p.doc_id, p.pos, p.word, p.tf * ln(t.n / d.df) AS value
    FROM per_row p JOIN df d USING (word), total t
)
SELECT doc_id, list({'name': word, 'value': value} ORDER BY pos) AS features
FROM weights
GROUP BY rid, doc_id
UNION ALL
SELECT doc_id, []::STRUCT(name VARCHAR, value DOUBLE)[] AS features
FROM rows_
WHERE sentence IS NOT NULL AND len(w) = 0
