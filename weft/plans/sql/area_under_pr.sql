-- Trapezoid area under the precision-recall curve starting at (0, 1).
WITH parts AS (SELECT string_split(value, ' ') AS f FROM score_lines),
scored AS (
    SELECT f[1]::DOUBLE AS score, f[2]::DOUBLE AS label
    FROM parts
    WHERE len(f) = 2
      AND regexp_full_match(f[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
),
counts AS (
    SELECT score AS threshold,
           sum(CASE WHEN label > 0.5 THEN 1 ELSE 0 END) AS pos,
           sum(CASE WHEN label > 0.5 THEN 0 ELSE 1 END) AS neg
    FROM scored GROUP BY score
),
totals AS (SELECT sum(pos) AS p_all, sum(neg) AS n_all FROM counts),
cum AS (
    SELECT threshold, pos, neg,
           sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, row_number() OVER w AS point
    FROM counts
    WINDOW w AS (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
t AS (
    SELECT threshold, pos, neg, tp, fp, point, p_all, n_all,
           tp / (tp + fp) AS prec,
           CASE WHEN p_all = 0 THEN 0.0 ELSE tp / p_all END AS rec,
           CASE WHEN n_all = 0 THEN 0.0 ELSE fp / n_all END AS fpr
    FROM cum, totals
)
, pts AS (
    SELECT point, rec, prec,
           coalesce(lag(rec) OVER (ORDER BY point), 0.0) AS rec0,
           coalesce(lag(prec) OVER (ORDER BY point), 1.0) AS prec0
    FROM t
)
SELECT coalesce(sum((rec - rec0) * (prec + prec0) / 2), 0.0) AS area FROM pts
