WITH results AS (
    SELECT
        study_week AS epi_week,
        unnest(lab_tests || ['any']) AS test_name,
        unnest([[res_chiks1], [res_chiks2], [resul_prnt], [resul_soro], [resul_pcr_],
                [res_chiks1, res_chiks2, resul_prnt, resul_soro, resul_pcr_]]) AS outcomes
    FROM cases, constants WHERE study_week IS NOT NULL
)
SELECT
    epi_week,
    test_name,
    count(*) AS n_notified,
    count(*) FILTER (list_has_any(outcomes, ['1', '2'])) AS n_tested,
    count(*) FILTER (list_contains(outcomes, '1')) AS n_positive,
    n_positive / nullif(n_tested, 0) AS positivity
FROM results GROUP BY epi_week, test_name
