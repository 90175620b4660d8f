WITH compared AS (
    SELECT
        src_file,
        epi_week <> strftime(onset, '%G%V') AS differ,
        CASE
            WHEN onset IS NULL OR sem_pri IS NULL THEN 'skipped'
            WHEN sem_pri = epi_week THEN 'agree'
            WHEN sem_pri = strftime(onset, '%G%V') THEN 'iso'
            WHEN sem_pri IN (SELECT epi_week FROM valid_weeks) THEN 'other'
            ELSE 'malformed'
        END AS verdict
    FROM cases LEFT JOIN all_weeks ON sunday = onset - dayofweek(onset)::INT
)
SELECT
    src_file,
    count(*) FILTER (verdict = 'skipped') AS n_skipped,
    count(*) FILTER (verdict = 'agree') AS n_agree,
    count(*) FILTER (verdict = 'iso') AS n_iso,
    count(*) FILTER (verdict = 'other') AS n_other_week,
    count(*) FILTER (verdict = 'malformed') AS n_malformed,
    count(*) FILTER (verdict <> 'skipped' AND differ) AS n_conventions_differ
FROM compared GROUP BY src_file
