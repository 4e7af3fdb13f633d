-- Per row with text, each distinct word in first-occurrence order scored df x ln(floor(N / df)).
WITH rows_ AS (
    SELECT row_number() OVER () AS rid, doc_id,
           CASE
               WHEN sentence = '' THEN ['']
               WHEN rtrim(sentence, ' ') = '' THEN []::VARCHAR[]
               ELSE string_split(rtrim(sentence, ' '), ' ')
           END AS w
    FROM docs
),
total AS (SELECT count(*) AS n FROM docs),
tokens AS (SELECT rid, doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS pos FROM rows_),
firsts AS (SELECT rid, doc_id, word, min(pos) AS pos FROM tokens GROUP BY rid, doc_id, word),
df AS (SELECT word, count(*) AS df FROM firsts GROUP BY word),
scores AS (SELECT word, df * ln((n // df)::DOUBLE) AS score FROM df, total)
SELECT doc_id, list({'name': f.word, 'value': s.score} ORDER BY f.pos) AS features
FROM firsts f JOIN scores s USING (word)
GROUP BY f.rid, f.doc_id
