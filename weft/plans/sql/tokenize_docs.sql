-- Lower-cased sentences split at each space, tab, line feed, carriage return, form feed
-- or vertical tab; trailing separators give nothing.
SELECT doc_id, lang,
       CASE
           WHEN sentence IS NULL THEN NULL
           WHEN sentence = '' THEN ['']
           WHEN regexp_replace(lower(sentence), '[ \t\n\r\f\v]+$', '') = '' THEN []::VARCHAR[]
           ELSE regexp_split_to_array(regexp_replace(lower(sentence), '[ \t\n\r\f\v]+$', ''), '[ \t\n\r\f\v]')
       END AS tokens
FROM docs
