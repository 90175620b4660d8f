SELECT
    m.cod6, m.cod7, m.nome, m.uf, populacao, fonte,
    CASE
        WHEN NOT regexp_full_match(m.cod7, '[0-9]{7}') OR m.cod7[1:6] <> m.cod6 THEN 'bad_code'
        WHEN populacao IS NULL OR populacao <= 0 THEN 'no_population'
        WHEN p.cod7 <> m.cod7 OR p.nome <> m.nome OR p.uf <> m.uf THEN 'differs'
        ELSE 'ok'
    END AS status
FROM region_members m LEFT JOIN municipal_population p USING (cod6)
