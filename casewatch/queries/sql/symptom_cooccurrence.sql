WITH names AS (SELECT unnest(symptoms) AS symptom, generate_subscripts(symptoms, 1) AS place FROM constants),
confirmed AS (
    SELECT [febre, mialgia, cefaleia, artralgia, artrite, exantema, dor_retro, nausea, vomito, conjuntvit] AS answers
    FROM notifications WHERE classi_fin = '13'
)
SELECT
    a.symptom AS symptom_a,
    b.symptom AS symptom_b,
    count(*) FILTER (answers[a.place] IN ('1', '2') AND answers[b.place] IN ('1', '2')) AS n_base,
    count(*) FILTER (answers[a.place] = '1' AND answers[b.place] IN ('1', '2')) AS n_a,
    count(*) FILTER (answers[a.place] IN ('1', '2') AND answers[b.place] = '1') AS n_b,
    count(*) FILTER (answers[a.place] = '1' AND answers[b.place] = '1') AS n_both,
    n_both * n_base / nullif(n_a * n_b, 0) AS lift
FROM names a JOIN names b ON a.symptom < b.symptom LEFT JOIN confirmed ON true
GROUP BY symptom_a, symptom_b
