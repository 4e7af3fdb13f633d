-- Directed edges: non-comment lines split on runs of spaces or tabs.
WITH parts AS (
    SELECT regexp_split_to_array(regexp_replace(value, '^[ \t]+', ''), '[ \t]+') AS f
    FROM edge_lines
    WHERE NOT starts_with(value, '#')
)
SELECT f[1]::BIGINT AS src, f[2]::BIGINT AS dst
FROM parts
WHERE len(f) >= 2
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
