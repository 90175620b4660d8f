SELECT
    notifying_uf AS uf,
    epi_week,
    floor((entry - sunday) / 7)::INT AS lag_weeks,
    count(*) AS n_cases,
    (sum(count(*)) OVER (PARTITION BY uf, epi_week ORDER BY lag_weeks))::BIGINT AS n_cumulative,
    n_cumulative / sum(count(*)) OVER (PARTITION BY uf, epi_week) AS share_entered
FROM cases JOIN study_weeks ON epi_week = sem_pri
WHERE notifying_uf IS NOT NULL AND lag_weeks BETWEEN 0 AND 28
GROUP BY uf, epi_week, lag_weeks
