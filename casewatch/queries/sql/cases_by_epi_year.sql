SELECT sem_pri[1:4] AS ano_epi, count(*) AS n, (SELECT count(*) FROM cases WHERE regional) AS n_extract
FROM cases WHERE regional AND sem_pri IS NOT NULL GROUP BY ano_epi
