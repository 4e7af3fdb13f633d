-- Trimmed, non-blank lines of numbers with the most common width.
WITH parts AS (
    SELECT line_no, string_split(trim(value, ' '), ' ') AS f
    FROM matrix_lines
    WHERE trim(value, ' ') <> ''
),
checked AS (
    SELECT line_no, f, len(f) AS width,
           coalesce(list_bool_and(list_transform(f, lambda x:
               regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))), true) AS is_num
    FROM parts
),
common AS (
    SELECT width FROM checked WHERE is_num GROUP BY width ORDER BY count(*) DESC, width LIMIT 1
)
SELECT line_no, list_transform(f, lambda x: x::DOUBLE) AS "values"
FROM checked JOIN common USING (width)
WHERE is_num
