WITH regional AS (
    SELECT
        * EXCLUDE (src_file, id_unidade, ano_nasc, ds_obs),
        count(*) AS n_copies
    FROM cases WHERE regional GROUP BY ALL
), labelled AS (
    SELECT
        regional.*,
        coalesce(cod6, 'other') AS home,
        coalesce(uf, 'other') AS home_state,
        coalesce(epi_week, 'unknown') AS onset_week,
        coalesce(epi_year::VARCHAR, 'unknown') AS onset_year,
        IF(age >= 80, '80+', coalesce(age // 10 * 10 || '-' || age // 10 * 10 + 9, 'unknown')) AS band,
        IF(cs_sexo IN ('F', 'M'), cs_sexo, 'unknown') AS stated_sex
    FROM regional
    LEFT JOIN region_members ON cod6 = id_mn_resi
    LEFT JOIN valid_weeks ON epi_week = sem_pri
), level_0 AS (
    SELECT *, IF(count(*) OVER (PARTITION BY home, onset_week, band, stated_sex) >= 5, 0, NULL) AS by_0 FROM labelled
), level_1 AS (
    SELECT *, coalesce(by_0, IF(count(*) OVER alike >= 5, 1, NULL)) AS by_1
    FROM level_0 WINDOW alike AS (PARTITION BY by_0, home, onset_year, band, stated_sex)
), level_2 AS (
    SELECT *, coalesce(by_1, IF(count(*) OVER alike >= 5, 2, NULL)) AS by_2
    FROM level_1 WINDOW alike AS (PARTITION BY by_1, home_state, onset_year, band, stated_sex)
), level_3 AS (
    SELECT *, coalesce(by_2, IF(count(*) OVER alike >= 5, 3, NULL)) AS coarse_level
    FROM level_2 WINDOW alike AS (PARTITION BY by_2, home_state, onset_year)
)
SELECT
    coarse_level,
    IF(coarse_level < 2, home, home_state) AS area,
    IF(coarse_level < 1, onset_week, onset_year) AS period,
    IF(coarse_level < 3, band, 'all') AS age_band,
    IF(coarse_level < 3, stated_sex, 'all') AS sex,
    classi_fin, criterio, evolucao, hospitaliz,
    febre, mialgia, cefaleia, artralgia, artrite, exantema, dor_retro, nausea, vomito, conjuntvit,
    hipertensa, diabetes, renal, auto_imune, hepatopat, acido_pept, hematolog,
    count(*) FILTER (coarse_level IS NULL) OVER () AS n_withheld
FROM (SELECT *, unnest(range(n_copies)) FROM level_3)
QUALIFY coarse_level IS NOT NULL
