WITH years AS (
    SELECT cod6, uf, populacao AS people, epi_year, sum(n_cases) AS ill, sum(n_deaths) AS dead
    FROM municipal_weeks GROUP BY ALL
)
SELECT
    area_level, area, epi_year,
    sum(people)::BIGINT AS populacao,
    sum(ill)::BIGINT AS n_cases,
    sum(dead)::BIGINT AS n_deaths,
    IF(populacao > 0, n_cases * 100000 / populacao, NULL) AS incidence
FROM (SELECT *, unnest(['municipality', 'state', 'nation']) AS area_level, unnest([cod6, uf, 'all']) AS area FROM years)
GROUP BY area_level, area, epi_year
