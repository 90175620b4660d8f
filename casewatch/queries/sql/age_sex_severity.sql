SELECT
    scope,
    study_year AS epi_year,
    IF(age >= 80, '80+', coalesce(age // 10 * 10 || '-' || age // 10 * 10 + 9, 'unknown')) AS age_band,
    IF(cs_sexo IN ('F', 'M'), cs_sexo, 'unknown') AS sex,
    count(*) AS n_cases,
    n_cases / sum(count(*)) OVER (PARTITION BY scope, study_year) AS share,
    count(*) FILTER (hospitaliz = '1') AS n_hospitalized,
    n_hospitalized / nullif(count(*) FILTER (hospitaliz IN ('1', '2')), 0) AS hospitalization_rate,
    count(*) FILTER (evolucao = '2') AS n_deaths,
    n_deaths / n_cases AS fatality_rate
FROM cases, (VALUES ('national'), ('regional')) scopes(scope)
WHERE probable AND study_year IS NOT NULL AND (regional OR scope = 'national')
GROUP BY scope, study_year, age_band, sex
