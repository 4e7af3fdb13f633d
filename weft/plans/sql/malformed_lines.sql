-- Rating lines whose '::' field count (trailing delimiters dropped) is not 4.
WITH counted AS (
    SELECT value,
           (CASE
                WHEN value = '' THEN 1
                WHEN regexp_replace(value, '(::)+$', '') = '' THEN 0
                ELSE len(string_split(regexp_replace(value, '(::)+$', ''), '::'))
            END)::INTEGER AS fields
    FROM rating_lines
)
SELECT value, fields FROM counted WHERE fields <> 4
