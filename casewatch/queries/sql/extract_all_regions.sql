WITH members AS (SELECT regiao, list(DISTINCT cod6) AS codes FROM region_catalog GROUP BY regiao),
pairs AS (SELECT id_municip, id_mn_resi, count(*) AS n FROM notifications GROUP BY ALL),
touching AS (
    SELECT *, list_contains(codes, id_municip) AS notified, list_contains(codes, id_mn_resi) AS resident
    FROM members, pairs WHERE notified OR resident
)
SELECT
    regiao,
    len(members.codes) AS n_members,
    coalesce(sum(n), 0)::BIGINT AS n_rows,
    sum(IF(notified, n, 0))::BIGINT AS n_notified,
    sum(IF(resident, n, 0))::BIGINT AS n_resident,
    coalesce(sum(IF(id_municip = id_mn_resi, 0, n)), 0)::BIGINT AS n_cross,
    n_members - len(list_intersect(members.codes, list(id_municip) || list(id_mn_resi))) AS n_silent
FROM members LEFT JOIN touching USING (regiao)
GROUP BY regiao, members.codes
