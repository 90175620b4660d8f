SELECT cod6, sem_pri AS epi_week, count(*) AS n_reported, sum(IF(f > 0, 1 / f, 1)) AS nowcast,
       IF(populacao > 0, nowcast * 100000 / populacao, NULL) AS nowcast_incidence
FROM cases JOIN municipal_population ON cod6 = id_mn_resi LEFT JOIN curve ON dias = snapshot - onset
WHERE timed AND sem_pri IN (SELECT epi_week FROM study_weeks ORDER BY sunday DESC LIMIT 12)
GROUP BY cod6, sem_pri, populacao
