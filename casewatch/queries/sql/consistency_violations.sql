WITH verdicts AS (
    SELECT
        src_file,
        onset > notified AS onset_after_notification,
        notified > entry AS notification_after_entry,
        notified > closing AS notification_after_closing,
        onset > death.day AS onset_after_death,
        IF(evolucao IN ('2', '3', '4'), death.day IS NULL, NULL) AS death_without_date,
        IF(cs_gestant IN ('1', '2', '3', '4'), (cs_sexo = 'M') IS TRUE, NULL) AS pregnant_male,
        IF(regexp_full_match(id_mn_resi, '[0-9]{6}'), sg_uf <> id_mn_resi[1:2], NULL) AS state_mismatch,
        IF(notified IS NOT NULL, nu_ano <> dt_notific[1:4], NULL) AS year_mismatch
    FROM cases LEFT JOIN valid_days death ON text = dt_obito
)
SELECT src_file, rule_name, count(broken) AS n_checked, count(*) FILTER (broken) AS n_failed
FROM verdicts UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(* EXCLUDE src_file)))
GROUP BY ALL
