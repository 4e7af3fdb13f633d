-- Valid LIBSVM lines of svm_lines: label, width over all valid lines, 0-based indices, values.
WITH kept AS (
    SELECT line_no, value, string_split(value, ' ') AS t
    FROM svm_lines
    WHERE trim(value, ' ') <> '' AND NOT starts_with(value, '#')
),
parsed AS (
    SELECT line_no, t,
           list_transform(t[2:], lambda p: TRY_CAST(split_part(p, ':', 1) AS INTEGER)) AS idx,
           regexp_full_match(value,
               '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?( [0-9]{1,10}:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)*') AS shape_ok
    FROM kept
),
valid AS (
    SELECT line_no, t, idx
    FROM parsed
    WHERE shape_ok
      AND coalesce(list_bool_and(list_transform(idx, lambda x, i: x IS NOT NULL AND x > coalesce(idx[i - 1], 0))), true)
),
width AS (SELECT max(idx[len(idx)]) AS size FROM valid)
SELECT line_no,
       t[1]::DOUBLE AS label,
       size::INTEGER AS size,
       list_transform(idx, lambda x: x - 1) AS indices,
       list_transform(t[2:], lambda p: split_part(p, ':', 2)::DOUBLE) AS "values"
FROM valid, width
