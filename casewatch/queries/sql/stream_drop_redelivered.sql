SELECT DISTINCT dt_notific, dt_sin_pri, id_municip, id_unidade, ano_nasc, nu_idade_n, cs_sexo FROM versions
