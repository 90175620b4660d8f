WITH replays AS (SELECT as_of FROM month_ends, latest WHERE as_of BETWEEN DATE '2022-01-31' AND snapshot - 200),
bases AS (
    SELECT as_of, delay, count(*) AS n FROM replays, cases
    WHERE timed AND entry <= as_of AND as_of - onset >= 120 GROUP BY ALL
),
curves AS (SELECT as_of, dias, sum(IF(delay <= dias, n, 0)) / sum(n) AS f FROM bases, lags GROUP BY ALL),
scopes AS (SELECT as_of, unnest(['national', 'regional']) AS scope FROM replays),
targets AS (
    SELECT as_of, scope, as_of - onset AS dias, entry <= as_of AS known FROM scopes, cases
    WHERE timed AND dias BETWEEN 0 AND 27 AND (regional OR scope = 'national')
)
SELECT as_of, scope, count(*) FILTER (known) AS n_known, sum(IF(known, IF(f > 0, 1 / f, 1), 0)) AS nowcast,
       count(known) AS n_final, nowcast / nullif(n_final, 0) AS nowcast_ratio
FROM scopes LEFT JOIN targets USING (as_of, scope) LEFT JOIN curves USING (as_of, dias)
GROUP BY as_of, scope
