SELECT
    blanked.* EXCLUDE (src_file, id_unidade, ano_nasc, ds_obs),
    sem_pri[1:4] AS ano_epi,
    nullif(sem_pri[5:6], '') AS se,
    notifier.nome AS mun_notif_nome,
    residence.nome AS mun_resi_nome,
    residence.uf AS mun_resi_uf,
    IF(id_municip = id_mn_resi, '0', '1') AS fora_do_mun
FROM blanked
LEFT JOIN region_members notifier ON notifier.cod6 = id_municip
LEFT JOIN region_members residence ON residence.cod6 = id_mn_resi
WHERE notifier.cod6 IS NOT NULL OR residence.cod6 IS NOT NULL
