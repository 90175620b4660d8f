SELECT
    raw_code,
    count(*) FILTER (place_role = 'id_municip') AS n_as_notifier,
    count(*) FILTER (place_role = 'id_mn_resi') AS n_as_residence,
    cod6 AS repaired_cod6,
    nome AS repaired_nome
FROM blanked UNPIVOT (raw_code FOR place_role IN (id_municip, id_mn_resi))
LEFT JOIN municipal_population
    ON cod6 = regexp_replace(raw_code, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')[1:6]
WHERE raw_code NOT IN (SELECT cod6 FROM municipal_population)
GROUP BY ALL
