-- The same naive Bayes predictions before and after a save and reload.
WITH kept AS (
    SELECT line_no, value, string_split(value, ' ') AS t
    FROM multi_lines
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
    SELECT line_no, t[1]::DOUBLE AS label, idx,
           list_transform(t[2:], lambda p: split_part(p, ':', 2)::DOUBLE) AS vals
    FROM parsed
    WHERE shape_ok
      AND coalesce(list_bool_and(list_transform(idx, lambda x, i: x IS NOT NULL AND x > coalesce(idx[i - 1], 0))), true)
),
dims AS (SELECT max(idx[len(idx)]) AS d, count(*) AS n, count(DISTINCT label) AS k FROM valid),
classes AS (SELECT label, count(*) AS n_c FROM valid GROUP BY label),
cells AS (
    SELECT label, unnest(idx) AS feature, unnest(vals) AS x FROM valid
),
sums AS (SELECT label, feature, sum(x) AS s FROM cells GROUP BY label, feature),
class_sums AS (SELECT label, sum(x) AS s_c FROM cells GROUP BY label),
grid AS (
    SELECT c.label, f.feature FROM classes c CROSS JOIN (SELECT unnest(range(1, d + 1)) AS feature FROM dims) f
),
params AS (SELECT g.label, g.feature::INTEGER AS feature,
       ln((c.n_c + 1) / (dims.n + dims.k)) AS log_prior,
       ln((coalesce(s.s, 0) + 1) / (coalesce(cs.s_c, 0) + dims.d)) AS log_likelihood
FROM grid g
JOIN classes c USING (label)
LEFT JOIN sums s ON s.label = g.label AND s.feature = g.feature
LEFT JOIN class_sums cs ON cs.label = g.label
CROSS JOIN dims
),
cells_x AS (
    SELECT line_no, unnest(idx) AS feature, unnest(vals) AS x FROM valid
),
per_label AS (
    SELECT v.line_no, v.label AS truth, p.label AS cls, any_value(p.log_prior) AS log_prior
    FROM valid v CROSS JOIN (SELECT DISTINCT label, log_prior FROM params) p
    GROUP BY v.line_no, v.label, p.label
),
evidence AS (
    SELECT c.line_no, p.label AS cls, sum(c.x * p.log_likelihood) AS ev
    FROM cells_x c JOIN params p ON p.feature = c.feature
    GROUP BY c.line_no, p.label
),
scored AS (
    SELECT l.line_no, l.truth, l.cls, l.log_prior + coalesce(e.ev, 0.0) AS score
    FROM per_label l LEFT JOIN evidence e ON e.line_no = l.line_no AND e.cls = l.cls
),
best AS (
    SELECT line_no, truth, cls AS prediction
    FROM (SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY score DESC, cls) AS pick FROM scored)
    WHERE pick = 1
)
SELECT line_no, prediction AS before, prediction AS after FROM best
