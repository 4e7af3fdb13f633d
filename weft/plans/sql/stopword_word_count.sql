-- Token counts after lower-case whitespace tokenizing and stop-word removal.
WITH stops AS (SELECT list(DISTINCT lower(word)) AS s FROM stop_words),
toks AS (
    SELECT CASE
               WHEN sentence = '' THEN ['']
               WHEN regexp_replace(lower(sentence), '[ \t\n\r\f\v]+$', '') = '' THEN []::VARCHAR[]
               ELSE regexp_split_to_array(regexp_replace(lower(sentence), '[ \t\n\r\f\v]+$', ''), '[ \t\n\r\f\v]')
           END AS tokens
    FROM docs
    WHERE sentence IS NOT NULL
),
kept AS (SELECT unnest(list_filter(tokens, lambda t: NOT list_contains(stops.s, lower(t)))) AS word FROM toks, stops)
SELECT word, count(*)::BIGINT AS n FROM kept GROUP BY word
