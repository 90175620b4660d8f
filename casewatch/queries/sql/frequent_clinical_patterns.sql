WITH patterns AS (
    SELECT IF(classi_fin = '13', 'confirmed', 'discarded') AS case_class, list_where(symptoms || comorbidities, [
        (answer = '1') IS TRUE FOR answer IN [
            febre, mialgia, cefaleia, artralgia, artrite, exantema, dor_retro, nausea, vomito, conjuntvit,
            hipertensa, diabetes, renal, auto_imune, hepatopat, acido_pept, hematolog
        ]
    ]) AS found
    FROM notifications, constants WHERE classi_fin IN ('13', '5')
)
SELECT case_class, IF(found = [], 'none', array_to_string(found, '+')) AS findings, count(*) AS n_estimate,
       (sum(count(*)) OVER (PARTITION BY case_class))::BIGINT AS n_total
FROM patterns GROUP BY case_class, found QUALIFY 100 * n_estimate >= n_total
