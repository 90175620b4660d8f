SELECT
    cod6,
    epi_week,
    count(*) AS n_notified,
    count(*) FILTER (probable) AS n_probable,
    count(*) FILTER (classi_fin = '13') AS n_confirmed,
    IF(populacao > 0, n_probable * 100000 / populacao, NULL) AS incidence,
    max(entry) AS last_entry
FROM cases JOIN municipal_population ON cod6 = id_mn_resi JOIN valid_weeks ON epi_week = sem_pri
GROUP BY cod6, epi_week, populacao
