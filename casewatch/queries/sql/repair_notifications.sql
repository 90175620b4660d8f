WITH delivered AS (
    SELECT src_file, column_name, value,
           regexp_replace(value, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS bare
    FROM notifications
    UNPIVOT (value FOR column_name IN (dt_notific, dt_sin_pri, dt_digita, dt_encerra, sem_pri, id_municip, id_mn_resi))
),
spellings AS (
    SELECT 'dt' AS kind,
           unnest([text, strftime(day, '%Y%m%d'), strftime(day, '%d/%m/%Y'), text || ' at some time']) AS spelt,
           text AS meant
    FROM valid_days
    UNION ALL SELECT 'se', unnest([epi_week, epi_week[1:4] || '-' || epi_week[5:6]]), epi_week FROM valid_weeks
)
SELECT src_file, column_name, count(*) AS n_repaired, min(value) AS example
FROM delivered
LEFT JOIN spellings ON kind = column_name[1:2] AND spelt = regexp_replace(bare, '[T ]\d\d:\d\d:\d\d$', ' at some time')
WHERE value <> IF(column_name[1:2] = 'id' AND regexp_full_match(bare, '\d{6,7}(\.0)?'), bare[1:6], meant)
GROUP BY src_file, column_name
