SELECT
    home_uf AS uf,
    study_year AS epi_year,
    count(*) AS n_female,
    count(*) FILTER (cs_gestant = '1') AS n_first,
    count(*) FILTER (cs_gestant = '2') AS n_second,
    count(*) FILTER (cs_gestant = '3') AS n_third,
    count(*) FILTER (cs_gestant = '4') AS n_unknown_trimester,
    count(*) FILTER (cs_gestant IN ('1', '2', '3', '4') AND hospitaliz = '1') AS n_pregnant_admitted,
    (n_first + n_second + n_third + n_unknown_trimester) / n_female AS pregnant_share
FROM cases WHERE probable AND cs_sexo = 'F' AND home_uf IS NOT NULL AND study_year IS NOT NULL
GROUP BY home_uf, study_year
