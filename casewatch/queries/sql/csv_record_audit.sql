SELECT
    file_id,
    len(header) AS n_columns,
    len(body) AS n_records,
    len([1 FOR fields IN body IF len(fields) < len(header)]) AS n_short,
    len([1 FOR fields IN body IF len(fields) > len(header)]) AS n_long,
    len([1 FOR fields IN body IF contains(list_aggregate(fields, 'string_agg'), chr(10))]) AS n_multiline
FROM csv_files
