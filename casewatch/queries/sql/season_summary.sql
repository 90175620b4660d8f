SELECT
    home_uf AS uf,
    study_year AS epi_year,
    count(*) AS n_cases,
    count(DISTINCT id_mn_resi) AS n_municipalities,
    first(study_week ORDER BY n_in_week DESC, study_week) AS peak_week,
    max(n_in_week) AS peak_cases,
    list(study_week ORDER BY study_week)[(n_cases + 9) // 10] AS start_week,
    list(study_week ORDER BY study_week)[(n_cases + 1) // 2] AS middle_week,
    list(study_week ORDER BY study_week)[(9 * n_cases + 9) // 10] AS end_week
FROM (SELECT *, count(*) OVER (PARTITION BY home_uf, study_week) AS n_in_week FROM cases WHERE probable)
WHERE home_uf IS NOT NULL AND study_week IS NOT NULL
GROUP BY home_uf, study_year
