SELECT
    coalesce(home_uf, 'unknown') AS uf,
    study_year AS epi_year,
    count(*) AS n_notified,
    count(*) FILTER (probable) AS n_probable,
    count(*) FILTER (classi_fin = '13' AND criterio = '1') AS n_lab_confirmed,
    count(*) FILTER (classi_fin = '13' AND criterio IS DISTINCT FROM '1') AS n_other_confirmed,
    count(*) FILTER (classi_fin = '5') AS n_discarded,
    count(*) FILTER (classi_fin = '8') AS n_inconclusive,
    count(*) FILTER (classi_fin IS NULL) AS n_open,
    count(*) FILTER (classi_fin NOT IN ('13', '5', '8')) AS n_bad_code
FROM cases WHERE study_year IS NOT NULL GROUP BY ALL
