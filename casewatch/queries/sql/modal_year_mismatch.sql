WITH modal AS (
    SELECT src_file, nu_ano AS modal_year FROM cases WHERE regional AND nu_ano IS NOT NULL
    GROUP BY src_file, nu_ano
    QUALIFY row_number() OVER (PARTITION BY src_file ORDER BY count(*) DESC, nu_ano) = 1
)
SELECT src_file, modal_year, count(*) AS n_region,
       count(*) FILTER (sem_pri[1:4] IS DISTINCT FROM modal_year) AS n_mismatch
FROM cases JOIN modal USING (src_file) WHERE regional GROUP BY ALL
