SELECT
    src_file,
    coalesce(valid_weeks.epi_week, 'unknown') AS epi_week,
    src_file IN (SELECT src_file FROM notifications_refresh) AS replaced,
    count(*) AS n_rows,
    count(*) FILTER (classi_fin = '13') AS n_confirmed,
    max(day) AS last_entry
FROM versions LEFT JOIN valid_weeks ON valid_weeks.epi_week = sem_pri LEFT JOIN valid_days ON text = dt_digita
WHERE version = 'new' GROUP BY src_file, valid_weeks.epi_week
