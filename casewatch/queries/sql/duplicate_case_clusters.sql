WITH RECURSIVE forms AS (
    SELECT id_mn_resi, cs_sexo, ano_nasc, [id_mn_resi, cs_sexo, ano_nasc] AS patient, onset, notified, id_unidade
    FROM cases WHERE onset IS NOT NULL AND id_mn_resi IS NOT NULL AND cs_sexo IS NOT NULL AND ano_nasc IS NOT NULL
),
links AS (
    SELECT DISTINCT patient, a.onset AS reached, b.onset AS onward
    FROM forms a JOIN forms b USING (patient, notified, id_unidade)
),
reachable AS (
    SELECT patient, onset, onset AS reached FROM forms
    UNION SELECT patient, onset, onward FROM reachable JOIN links USING (patient, reached)
)
SELECT id_mn_resi, cs_sexo, ano_nasc, first_onset, max(onset) AS last_onset,
       count(*) AS n_rows, count(DISTINCT id_unidade) AS n_units
FROM forms JOIN (SELECT patient, onset, min(reached) AS first_onset FROM reachable GROUP BY ALL) USING (patient, onset)
GROUP BY ALL HAVING n_rows > 1
