-- Valid 'user::item::rating::time' lines as typed rows.
WITH parts AS (
    SELECT string_split(regexp_replace(value, '(::)+$', ''), '::') AS f FROM rating_lines
)
SELECT f[1]::INTEGER AS "user", f[2]::INTEGER AS item, f[3]::FLOAT AS rating, f[4]::BIGINT AS ts
FROM parts
WHERE len(f) = 4
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
