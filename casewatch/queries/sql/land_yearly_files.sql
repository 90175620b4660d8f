SELECT
    folder_id, src_file,
    form.nu_ano, form.dt_notific, form.sem_not, form.dt_sin_pri, form.sem_pri, form.dt_digita,
    form.sg_uf_not, form.id_municip, form.sg_uf, form.id_mn_resi,
    form.nu_idade_n, form.cs_sexo, form.cs_gestant, form.cs_raca,
    form.classi_fin, form.criterio, form.evolucao, form.dt_obito, form.dt_encerra, form.hospitaliz, form.dt_invest,
    form.res_chiks1, form.res_chiks2, form.resul_prnt, form.resul_soro, form.resul_pcr_,
    form.febre, form.mialgia, form.cefaleia, form.artralgia, form.artrite,
    form.exantema, form.dor_retro, form.nausea, form.vomito, form.conjuntvit,
    form.hipertensa, form.diabetes, form.renal, form.auto_imune, form.hepatopat, form.acido_pept, form.hematolog
FROM csv_cases
