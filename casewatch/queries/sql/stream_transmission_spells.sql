WITH ill AS (SELECT id_mn_resi AS cod6, onset, classi_fin FROM cases
             WHERE probable AND home_uf IS NOT NULL AND onset IS NOT NULL),
onsets AS (SELECT DISTINCT cod6, onset FROM ill),
starts AS (
    SELECT cod6, onset AS first_onset FROM onsets
    WHERE NOT EXISTS (FROM onsets earlier
                      WHERE earlier.cod6 = onsets.cod6 AND onsets.onset - earlier.onset BETWEEN 1 AND 14)
)
SELECT ill.cod6, first_onset, max(onset) AS last_onset, count(*) AS n_cases,
       count(*) FILTER (classi_fin = '13') AS n_confirmed
FROM ill ASOF JOIN starts ON ill.cod6 = starts.cod6 AND onset >= first_onset GROUP BY ALL
