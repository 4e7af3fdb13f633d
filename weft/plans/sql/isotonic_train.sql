-- Non-decreasing least-squares fit of the label on feature 1 (0 when absent), one row per
-- distinct x: fitted(x) = max over a <= x of min over b >= x of the mean label on [a, b].
WITH kept AS (
    SELECT line_no, value, string_split(value, ' ') AS t
    FROM reg_lines
    WHERE trim(value, ' ') <> '' AND NOT starts_with(value, '#')
),
parsed AS (
    SELECT t,
           list_transform(t[2:], lambda p: TRY_CAST(split_part(p, ':', 1) AS INTEGER)) AS idx,
           regexp_full_match(value,
               '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?( [0-9]{1,10}:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)*') AS shape_ok
    FROM kept
),
valid AS (
    SELECT t[1]::DOUBLE AS label,
           coalesce(CASE WHEN idx[1] = 1 THEN split_part(t[2], ':', 2)::DOUBLE END, 0.0) AS x
    FROM parsed
    WHERE shape_ok
      AND coalesce(list_bool_and(list_transform(idx, lambda x, i: x IS NOT NULL AND x > coalesce(idx[i - 1], 0))), true)
),
pooled AS (SELECT x, sum(label) AS s, count(*) AS w FROM valid GROUP BY x),
ranked AS (
    SELECT x, sum(s) OVER (ORDER BY x) AS cs, sum(w) OVER (ORDER BY x) AS cw,
           sum(s) OVER (ORDER BY x) - s AS cs0, sum(w) OVER (ORDER BY x) - w AS cw0
    FROM pooled
),
spans AS (
    SELECT a.x AS xa, b.x AS xb, (b.cs - a.cs0) / (b.cw - a.cw0) AS mean
    FROM ranked a JOIN ranked b ON a.x <= b.x
),
inner_min AS (
    SELECT p.x, s.xa, min(s.mean) AS m
    FROM pooled p JOIN spans s ON s.xa <= p.x AND s.xb >= p.x
    GROUP BY p.x, s.xa
)
SELECT x, max(m) AS fitted FROM inner_min GROUP BY x
