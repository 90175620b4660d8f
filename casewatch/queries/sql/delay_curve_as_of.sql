WITH bases AS (
    SELECT as_of, delay, count(*) AS n FROM month_ends, cases
    WHERE as_of BETWEEN DATE '2021-01-31' AND (FROM latest) AND timed AND entry <= as_of AND as_of - onset >= 120
    GROUP BY ALL
)
SELECT as_of, dias, sum(IF(delay <= dias, n, 0)) / sum(n) AS f, sum(n)::BIGINT AS n_base FROM bases, lags GROUP BY ALL
