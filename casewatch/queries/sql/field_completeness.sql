SELECT src_file, uf, column_name, count(*) AS n_rows, count(value) AS n_filled, n_filled / n_rows AS filled_share
FROM (
    SELECT blanked.* EXCLUDE (id_unidade, ano_nasc, ds_obs), coalesce(uf, 'unknown') AS uf
    FROM blanked LEFT JOIN municipal_population ON cod6 = id_municip
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (src_file, uf))))
GROUP BY src_file, uf, column_name
