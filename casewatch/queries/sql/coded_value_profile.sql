WITH code_lists(column_name, codes) AS (
    FROM (VALUES
        ('cs_sexo', 'F M I'), ('cs_gestant', '1 2 3 4 5 6 9'), ('cs_raca', '1 2 3 4 5 9'), ('classi_fin', '13 5 8'),
        ('criterio', '1 2 3'), ('evolucao', '1 2 3 4 9'), ('hospitaliz', '1 2 9')
    )
    UNION ALL SELECT unnest(lab_tests), '1 2 3 4' FROM constants
    UNION ALL SELECT unnest(symptoms || comorbidities), '1 2 9' FROM constants
)
SELECT
    column_name,
    raw_value,
    count(*) AS n_rows,
    n_rows / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    list_contains(string_split(codes, ' '), raw_value) AS in_code_list,
    count(DISTINCT src_file) AS n_files
FROM blanked UNPIVOT (raw_value FOR column_name IN (COLUMNS(* EXCLUDE src_file))) JOIN code_lists USING (column_name)
GROUP BY column_name, raw_value, codes
