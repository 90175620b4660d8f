WITH labelled AS (
    SELECT
        place_role,
        IF(place_role = 'notifier', id_municip, id_mn_resi) AS area,
        unnest(IF(epi_week IS NULL, ['unknown', 'all'], [epi_week, epi_year::VARCHAR, 'all'])) AS period,
        CASE
            WHEN classi_fin = '13' THEN 'confirmed'
            WHEN classi_fin = '5' THEN 'discarded'
            WHEN classi_fin = '8' THEN 'inconclusive'
            WHEN classi_fin IS NULL THEN 'open'
            ELSE 'other'
        END AS case_class,
        IF(cs_sexo IN ('F', 'M'), cs_sexo, 'unknown') AS sex,
        IF(age >= 80, '80+', coalesce(age // 10 * 10 || '-' || age // 10 * 10 + 9, 'unknown')) AS age_band,
        hospitaliz, evolucao, id_municip, id_mn_resi
    FROM cases
    JOIN (VALUES ('notifier'), ('residence')) roles(place_role) ON IF(place_role = 'notifier', notified_inside, lives_inside)
    LEFT JOIN valid_weeks ON epi_week = sem_pri
)
SELECT
    place_role,
    coalesce(area, 'all') AS area,
    period,
    coalesce(case_class, 'all') AS case_class,
    coalesce(sex, 'all') AS sex,
    coalesce(age_band, 'all') AS age_band,
    count(*) AS n_cases,
    count(*) FILTER (hospitaliz = '1') AS n_hospitalized,
    count(*) FILTER (evolucao = '2') AS n_deaths,
    count(*) FILTER ((id_municip = id_mn_resi) IS NOT TRUE) AS n_cross
FROM labelled
GROUP BY place_role, period, CUBE (labelled.area, labelled.case_class, labelled.sex, labelled.age_band)
