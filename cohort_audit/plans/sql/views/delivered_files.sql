SELECT e.extract_id, table_name, coalesce(fields, []) AS header,
       [name FOR name IN if(table_name = 'patients', ['subject_id', 'gender', 'anchor_age'],
                            ['subject_id', 'hadm_id', 'admittime', 'dischtime', 'hospital_expire_flag'])
        IF NOT list_contains(coalesce(fields, []), name)] AS missing
FROM csv_extracts e LEFT JOIN delivered_lines l ON e.extract_id = l.extract_id AND line_number = 1
WHERE table_name IN ('patients', 'admissions')
