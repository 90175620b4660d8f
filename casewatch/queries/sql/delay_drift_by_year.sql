WITH own AS (
    SELECT study_year AS epi_year, dias, count(*) AS n, avg(delay) AS mean, count(*) FILTER (delay <= dias) AS n_within
    FROM cases, lags WHERE mature AND study_year IS NOT NULL GROUP BY ALL
)
SELECT
    epi_year,
    max(n) AS n_base,
    max(mean) AS mean_delay,
    (min(dias) FILTER (2 * n_within >= n))::INT AS median_delay,
    (min(dias) FILTER (10 * n_within >= 9 * n))::INT AS p90_delay,
    max(abs(n_within / n - f)) AS max_gap
FROM own JOIN curve USING (dias) GROUP BY epi_year
