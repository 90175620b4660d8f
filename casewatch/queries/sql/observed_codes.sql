SELECT
    code,
    code IN (SELECT cod6 FROM region_members) AS is_member,
    count(*) FILTER (place_role = 'id_municip') AS n_as_notifier,
    count(*) FILTER (place_role = 'id_mn_resi') AS n_as_residence
FROM cases UNPIVOT (code FOR place_role IN (id_municip, id_mn_resi))
WHERE regional GROUP BY code
