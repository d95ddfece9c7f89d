SELECT extract_id, table_name, len(fields) <> len(header) AS ragged,
       nullif(fields[list_position(header, 'subject_id')], '') AS subject_id,
       nullif(fields[list_position(header, 'gender')], '') AS gender,
       nullif(fields[list_position(header, 'anchor_age')], '') AS anchor_age,
       nullif(fields[list_position(header, 'hadm_id')], '') AS hadm_id,
       nullif(fields[list_position(header, 'admittime')], '') AS admittime,
       nullif(fields[list_position(header, 'dischtime')], '') AS dischtime,
       nullif(fields[list_position(header, 'hospital_expire_flag')], '') AS hospital_expire_flag
FROM delivered_files JOIN delivered_lines USING (extract_id)
WHERE len(missing) = 0 AND line_number > 1
