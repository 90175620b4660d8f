SELECT
    src_file,
    count(*) AS n_national,
    count(*) FILTER (regional) AS n_region,
    count(*) FILTER (notified_inside AND lives_inside) AS n_both,
    count(*) FILTER (notified_inside AND NOT lives_inside) AS n_notifier_only,
    count(*) FILTER (lives_inside AND NOT notified_inside) AS n_residence_only
FROM cases GROUP BY src_file
