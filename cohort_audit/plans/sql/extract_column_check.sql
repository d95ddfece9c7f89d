SELECT extract_id, table_name, len(missing) = 0 AS accepted, missing,
       (SELECT count(*) FROM delivered_lines l WHERE l.extract_id = f.extract_id AND line_number > 1) AS records
FROM delivered_files f
