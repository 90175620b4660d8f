WITH wanted AS (SELECT file_id, file_name, upper(unnest(listed)) AS column_name FROM csv_files, constants),
found AS (SELECT file_id, file_name, unnest(header) AS column_name FROM csv_files)
SELECT file_id, column_name, file_name,
       IF(list_contains(required_names, column_name), 'required_absent', 'optional_absent') AS kind
FROM (FROM wanted EXCEPT FROM found), constants
UNION ALL
SELECT file_id, column_name, file_name, 'unlisted' FROM (FROM found EXCEPT FROM wanted)
