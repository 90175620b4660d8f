WITH headers AS (
    SELECT
        folder_id,
        count(*) AS n_files,
        min(file_name) FILTER (absent_column IS NOT NULL) AS bad_file,
        arg_min(absent_column, file_name) AS bad_column
    FROM csv_files GROUP BY folder_id
),
counts AS (
    SELECT
        folder_id,
        count(*) FILTER (regional) AS regional_rows,
        max(entry) AS last_entry,
        count(*) FILTER (entry - onset BETWEEN 0 AND 200 AND own_snapshot - onset >= 120) AS mature_rows
    FROM (SELECT *, max(entry) OVER (PARTITION BY folder_id) AS own_snapshot
          FROM headers LEFT JOIN dated_csv_cases USING (folder_id) WHERE bad_file IS NULL)
    GROUP BY folder_id
)
SELECT
    folder_id,
    CASE
        WHEN n_files IS NULL THEN 'no_files'
        WHEN bad_file IS NOT NULL THEN 'missing_column'
        WHEN regional_rows = 0 THEN 'empty_extract'
        WHEN mature_rows = 0 THEN 'no_mature_rows'
        WHEN mature_rows < 1000 THEN 'small_base'
        ELSE 'ok'
    END AS status,
    bad_file, bad_column, regional_rows AS n_regional, last_entry AS snapshot, mature_rows AS n_mature
FROM (SELECT DISTINCT folder_id FROM yearly_files)
LEFT JOIN headers USING (folder_id) LEFT JOIN counts USING (folder_id)
