SELECT * EXCLUDE (version, id_unidade, ano_nasc, ds_obs),
       count(*) FILTER (version = 'old') AS n_old, count(*) FILTER (version = 'new') AS n_new
FROM versions GROUP BY ALL HAVING n_old <> n_new
