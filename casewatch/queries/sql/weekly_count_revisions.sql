SELECT uf, epi_week, count(*) FILTER (version = 'old') AS n_before, count(*) FILTER (version = 'new') AS n_after,
       n_after - n_before AS revision
FROM versions JOIN municipal_population ON cod6 = id_mn_resi JOIN valid_weeks ON epi_week = sem_pri
WHERE classi_fin IS DISTINCT FROM '5'
GROUP BY uf, epi_week HAVING n_before <> n_after
