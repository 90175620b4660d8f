SELECT place_role, raw_code, cod6, raw_code = cod6 AS exact_match,
       count(*) AS n_rows, count(*) FILTER (NOT regional) AS n_lost
FROM (
    SELECT 'notifier' AS place_role, id_municip AS raw_code, regional FROM cases
    UNION ALL SELECT 'residence', id_mn_resi, regional FROM cases
)
JOIN region_members ON cod6 = regexp_replace(raw_code, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')[1:6]
GROUP BY ALL
