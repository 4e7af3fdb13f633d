-- doc_id, lang and label joined by a tab; nulls written as null.
SELECT concat_ws(chr(9),
                 coalesce(CAST(doc_id AS VARCHAR), 'null'),
                 coalesce(lang, 'null'),
                 coalesce(CAST(label AS VARCHAR), 'null')) AS value
FROM docs
