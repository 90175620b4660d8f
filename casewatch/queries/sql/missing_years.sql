SELECT
    folder_id,
    count(*) FILTER (file_id IS NULL) AS n_missing,
    coalesce(string_agg(file_name, ', ' ORDER BY file_name) FILTER (file_id IS NULL), '') AS missing_files,
    n_missing = 0 AS complete
FROM (SELECT DISTINCT folder_id, 'CHIKBR' || range || '.csv' AS file_name FROM yearly_files, range(21, 27))
LEFT JOIN yearly_files USING (folder_id, file_name)
GROUP BY folder_id
