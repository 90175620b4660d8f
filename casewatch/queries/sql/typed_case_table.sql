SELECT
    src_file, epi_year, week_no,
    onset AS onset_date, notified AS notified_date, entry AS entry_date, closing AS closing_date,
    delay::INT AS delay_days,
    IF(regexp_full_match(id_municip, '[0-9]{6}'), id_municip, NULL) AS notifier,
    IF(regexp_full_match(id_mn_resi, '[0-9]{6}'), id_mn_resi, NULL) AS residence,
    age AS age_years,
    IF(cs_sexo IN ('F', 'M'), cs_sexo, NULL) AS sex,
    CASE
        WHEN classi_fin = '13' THEN 'confirmed'
        WHEN classi_fin = '5' THEN 'discarded'
        WHEN classi_fin = '8' THEN 'inconclusive'
        WHEN classi_fin IS NULL THEN 'open'
        ELSE 'other'
    END AS case_class,
    IF(hospitaliz IN ('1', '2'), hospitaliz = '1', NULL) AS hospitalized
FROM cases JOIN valid_weeks ON epi_week = sem_pri WHERE onset IS NOT NULL
