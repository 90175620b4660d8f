SELECT
    src_file,
    count(*) AS n_rows,
    count(*) FILTER (onset IS NULL OR entry IS NULL) AS n_undated,
    count(*) FILTER (delay < 0) AS n_negative,
    count(*) FILTER (delay > 200) AS n_too_long,
    count(*) FILTER (timed AND NOT mature) AS n_immature,
    count(*) FILTER (mature) AS n_mature,
    snapshot,
    (SELECT CASE WHEN count(*) = 0 THEN 'none' WHEN count(*) < 1000 THEN 'small' ELSE 'ok' END
     FROM cases WHERE mature) AS base_status
FROM cases GROUP BY src_file, snapshot
