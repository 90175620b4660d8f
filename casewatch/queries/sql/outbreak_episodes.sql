WITH marked AS (
    SELECT cod6, epi_week, n_cases AS n,
           count(*) OVER earlier = 8 AND n >= 3 AND n > 2 * avg(n_cases) OVER earlier AS high
    FROM municipal_weeks
    WINDOW earlier AS (PARTITION BY cod6 ORDER BY epi_week ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT cod6, min(epi_week) AS first_week, max(epi_week) AS last_week, count(*) AS n_weeks, sum(n)::BIGINT AS n_cases,
       first(epi_week ORDER BY n DESC, epi_week) AS peak_week, max(n) AS peak_cases
FROM (SELECT *, count(*) FILTER (NOT high) OVER (PARTITION BY cod6 ORDER BY epi_week) AS calm_weeks FROM marked)
WHERE high GROUP BY cod6, calm_weeks
