WITH weekly AS (SELECT uf, epi_week, epi_year, week_no, sum(n_cases)::BIGINT AS n FROM municipal_weeks GROUP BY ALL)
SELECT
    uf,
    epi_week,
    n AS n_cases,
    (n + lag(n, 1) OVER w + lag(n, 2) OVER w + lag(n, 3) OVER w) / 4 AS mean_4w,
    4 * mean_4w / nullif(lag(n, 4) OVER w + lag(n, 5) OVER w + lag(n, 6) OVER w + lag(n, 7) OVER w, 0) AS growth_ratio,
    n_last_year
FROM weekly
LEFT JOIN (SELECT uf, epi_year + 1 AS epi_year, week_no, n AS n_last_year FROM weekly) USING (uf, epi_year, week_no)
WINDOW w AS (PARTITION BY uf ORDER BY epi_week)
