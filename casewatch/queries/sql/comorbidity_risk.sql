WITH bands AS (
    SELECT
        comorbidity,
        count(*) AS n,
        count(*) FILTER (answer = '1') AS exposed,
        count(*) FILTER (answer = '1' AND hospitaliz = '1') AS exposed_admitted,
        count(*) FILTER (answer = '2') AS unexposed,
        count(*) FILTER (answer = '2' AND hospitaliz = '1') AS unexposed_admitted
    FROM cases
    UNPIVOT (answer FOR comorbidity IN (hipertensa, diabetes, renal, auto_imune, hepatopat, acido_pept, hematolog))
    WHERE probable AND age IS NOT NULL AND hospitaliz IN ('1', '2') AND answer IN ('1', '2')
    GROUP BY comorbidity, least(age // 10, 8)
)
SELECT
    comorbidity,
    coalesce(sum(exposed), 0)::BIGINT AS n_exposed,
    coalesce(sum(exposed_admitted), 0)::BIGINT AS n_exposed_admitted,
    coalesce(sum(unexposed), 0)::BIGINT AS n_unexposed,
    coalesce(sum(unexposed_admitted), 0)::BIGINT AS n_unexposed_admitted,
    n_exposed_admitted * n_unexposed / nullif(n_unexposed_admitted * n_exposed, 0) AS crude_ratio,
    sum(exposed_admitted * unexposed / n) / nullif(sum(unexposed_admitted * exposed / n), 0) AS adjusted_ratio
FROM (SELECT unnest(comorbidities) AS comorbidity FROM constants) LEFT JOIN bands USING (comorbidity)
GROUP BY comorbidity
