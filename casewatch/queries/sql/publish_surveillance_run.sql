WITH run AS (
    SELECT *, folder_id || '/' || src_file AS item, entry - onset BETWEEN 0 AND 200 AS timed,
           max(entry) OVER () AS snapshot
    FROM dated_csv_cases
),
base AS (SELECT entry - onset AS delay FROM run WHERE timed AND snapshot - onset >= 120),
modal AS (
    SELECT item, form['nu_ano'] AS modal_year FROM run WHERE regional AND modal_year IS NOT NULL
    GROUP BY item, modal_year
    QUALIFY row_number() OVER (PARTITION BY item ORDER BY count(*) DESC, modal_year) = 1
),
files AS (
    SELECT folder_id || '/' || file_name AS item, absent_column,
           len([name FOR name IN listed IF NOT list_contains(header, upper(name))]) AS columns_absent
    FROM csv_files, constants
),
per_file AS (
    SELECT
        item,
        columns_absent,
        count(src_file) AS rows_read,
        count(*) FILTER (regional) AS rows_regional,
        count(modal_year) FILTER (regional AND form['sem_pri'][1:4] IS DISTINCT FROM modal_year) AS year_mismatch
    FROM files LEFT JOIN run USING (item) LEFT JOIN modal USING (item)
    WHERE absent_column IS NULL
    GROUP BY ALL
)
SELECT metric, item, amount::DOUBLE AS amount
FROM per_file UNPIVOT (amount FOR metric IN (rows_read, rows_regional, year_mismatch, columns_absent))
UNION ALL SELECT 'file_rejected', item, 1 FROM files WHERE absent_column IS NOT NULL
UNION ALL SELECT 'extract_rows', 'all', count(*) FROM run WHERE regional
UNION ALL SELECT 'valid_delays', 'all', count(*) FROM run WHERE timed
UNION ALL SELECT 'mature_rows', 'all', count(*) FROM base
UNION ALL SELECT 'snapshot', max(entry)::VARCHAR, NULL FROM run
UNION ALL SELECT 'epi_year_rows', form['sem_pri'][1:4], count(*) FROM run
          WHERE regional AND form['sem_pri'] IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'entered_pct', dias::VARCHAR, 100 * avg((delay <= dias)::INT) FROM lags, base
          WHERE dias IN (7, 14, 21, 28, 42) GROUP BY dias
UNION ALL SELECT 'silent_member', cod6, 1 FROM region_members
          WHERE NOT EXISTS (FROM run WHERE cod6 IN (form['id_municip'], form['id_mn_resi']))
