-- Tokens (as tokenize_docs) without those equal to a lower-cased stop word.
WITH stops AS (SELECT list(DISTINCT lower(word)) AS s FROM stop_words),
toks AS (
    SELECT doc_id,
           CASE
               WHEN sentence IS NULL THEN NULL
               WHEN sentence = '' THEN ['']
               WHEN regexp_replace(lower(sentence), '[ \t\n\r\f\v]+$', '') = '' THEN []::VARCHAR[]
               ELSE regexp_split_to_array(regexp_replace(lower(sentence), '[ \t\n\r\f\v]+$', ''), '[ \t\n\r\f\v]')
           END AS tokens
    FROM docs
)
SELECT doc_id, list_filter(tokens, lambda t: NOT list_contains(stops.s, lower(t))) AS filtered
FROM toks, stops
