WITH last_week AS (SELECT max(epi_year) AS this_year, arg_max(week_no, sunday) AS this_week FROM study_weeks),
marked AS (
    SELECT
        id_mn_resi AS cod6, classi_fin, hospitaliz, evolucao, f,
        study_year = this_year AS is_current,
        epi_year = this_year - 1 AND week_no <= this_week AS is_last_year,
        delay >= 0 AND snapshot - onset <= 27 AS is_recent
    FROM cases CROSS JOIN last_week
    LEFT JOIN valid_weeks ON epi_week = sem_pri
    LEFT JOIN curve ON dias = snapshot - onset
    WHERE probable
)
SELECT
    cod6,
    region_members.nome,
    count(*) FILTER (is_current) AS n_cases,
    count(*) FILTER (is_current AND classi_fin = '13') AS n_confirmed,
    count(*) FILTER (is_current AND hospitaliz = '1') AS n_hospitalized,
    count(*) FILTER (is_current AND evolucao = '2') AS n_deaths,
    IF(populacao > 0, n_cases * 100000 / populacao, NULL) AS incidence,
    count(*) FILTER (is_last_year) AS n_last_year,
    count(*) FILTER (is_recent) AS n_recent,
    sum(IF(is_recent, IF(f > 0, 1 / f, 1), 0)) AS recent_nowcast
FROM region_members LEFT JOIN municipal_population USING (cod6) LEFT JOIN marked USING (cod6)
GROUP BY cod6, region_members.nome, populacao
