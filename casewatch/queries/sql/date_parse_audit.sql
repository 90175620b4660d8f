SELECT
    src_file,
    column_name,
    count(*) FILTER (value IS NULL) AS n_missing,
    count(day) AS n_valid,
    count(*) FILTER (day IS NULL AND regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS n_impossible,
    count(*) - n_missing - n_valid - n_impossible AS n_other_format,
    min(day) AS earliest,
    max(day) AS latest
FROM blanked
UNPIVOT INCLUDE NULLS (value FOR column_name IN (dt_notific, dt_sin_pri, dt_digita, dt_obito, dt_encerra, dt_invest))
LEFT JOIN valid_days ON text = value
GROUP BY src_file, column_name
