SELECT
    cod6,
    epi_week,
    region_members.nome,
    count(*) FILTER (probable) AS n_probable,
    count(*) FILTER (classi_fin = '13') AS n_confirmed,
    IF(populacao > 0, 100000 / populacao, NULL) * n_probable AS incidence,
    IF(populacao > 0, 100000 / populacao, NULL)
        * sum(n_probable) OVER (PARTITION BY cod6, epi_year ORDER BY epi_week) AS cumulative_incidence
FROM region_members LEFT JOIN municipal_population USING (cod6) CROSS JOIN study_weeks
LEFT JOIN cases ON id_mn_resi = cod6 AND sem_pri = epi_week
GROUP BY cod6, region_members.nome, populacao, epi_year, epi_week
