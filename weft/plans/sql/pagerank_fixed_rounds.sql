-- Ten synchronous PageRank rounds from 0.15, reset 0.15, parallel edges counted, no rescaling.
WITH RECURSIVE parts AS (
    SELECT regexp_split_to_array(regexp_replace(value, '^[ \t]+', ''), '[ \t]+') AS f
    FROM edge_lines
    WHERE NOT starts_with(value, '#')
),
edges AS (
    SELECT f[1]::BIGINT AS src, f[2]::BIGINT AS dst
    FROM parts
    WHERE len(f) >= 2
      AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
      AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
),
outdeg AS (SELECT src, count(*) AS d FROM edges GROUP BY src),
links AS (
    SELECT e.src, e.dst, count(*) / any_value(o.d) AS share
    FROM edges e JOIN outdeg o USING (src)
    GROUP BY e.src, e.dst
),
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
ranks(round, id, rank) AS (
    SELECT 0, id, 0.15::DOUBLE FROM vertices
    UNION ALL
    SELECT r.round + 1, v.id, 0.15 + 0.85 * coalesce(c.flow, 0.0)
    FROM (SELECT DISTINCT round FROM ranks) r
    CROSS JOIN vertices v
    LEFT JOIN (
        SELECT r2.round, l.dst, sum(l.share * r2.rank) AS flow
        FROM ranks r2 JOIN links l ON l.src = r2.id
        GROUP BY r2.round, l.dst
    ) c ON c.round = r.round AND c.dst = v.id
    WHERE r.round < 10
)
SELECT id, rank FROM ranks WHERE round = 10
