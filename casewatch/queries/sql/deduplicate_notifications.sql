WITH copies AS (
    SELECT src_file, row_number() OVER same AS copy_no, first(src_file) OVER same AS first_file
    FROM (SELECT src_file, list_value(*COLUMNS(* EXCLUDE src_file)) AS record FROM blanked)
    WINDOW same AS (PARTITION BY record ORDER BY src_file)
)
SELECT
    src_file,
    count(*) AS n_rows,
    count(*) FILTER (copy_no = 1) AS n_kept,
    count(*) FILTER (src_file > first_file) AS n_in_earlier_file,
    count(*) FILTER (copy_no > 1 AND src_file = first_file) AS n_repeated_in_file
FROM copies GROUP BY src_file
