WITH expected AS (FROM yearly_files WHERE file_name GLOB 'CHIKBR2[1-6].csv')
SELECT
    folder_id,
    file_name,
    (SELECT min(file_name) FROM expected WHERE folder_id = stray.folder_id AND csv_text = stray.csv_text) AS copy_of
FROM yearly_files stray
WHERE file_name GLOB 'CHIKBR*.csv' AND file_id NOT IN (SELECT file_id FROM expected)
