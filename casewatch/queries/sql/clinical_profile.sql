SELECT
    scope,
    CASE classi_fin WHEN '13' THEN 'confirmed' WHEN '5' THEN 'discarded' ELSE 'other' END AS case_class,
    finding,
    count(*) FILTER (answer = '1') AS n_yes,
    count(*) FILTER (answer IN ('1', '2')) AS n_answered,
    count(*) - n_answered AS n_unanswered,
    n_yes / nullif(n_answered, 0) AS prevalence
FROM cases UNPIVOT INCLUDE NULLS (answer FOR finding IN (
    febre, mialgia, cefaleia, artralgia, artrite, exantema, dor_retro, nausea, vomito, conjuntvit,
    hipertensa, diabetes, renal, auto_imune, hepatopat, acido_pept, hematolog
)), (VALUES ('national'), ('regional')) scopes(scope)
WHERE regional OR scope = 'national'
GROUP BY scope, case_class, finding
