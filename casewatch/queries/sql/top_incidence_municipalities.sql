SELECT
    uf,
    study_year AS epi_year,
    (row_number() OVER (PARTITION BY uf, study_year
                        ORDER BY count(*) / populacao DESC, count(*) DESC, cod6))::INT AS ranking,
    cod6,
    nome,
    count(*) AS n_cases,
    n_cases * 100000 / populacao AS incidence
FROM cases JOIN municipal_population ON cod6 = id_mn_resi
WHERE probable AND study_year IS NOT NULL AND populacao > 0
GROUP BY uf, study_year, cod6, nome, populacao
QUALIFY ranking <= 10
