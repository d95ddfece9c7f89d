WITH cells (table_name, column_name, value, unreadable) AS (
    SELECT 'patients', 'subject_id', subject_id::VARCHAR, false FROM patients
    UNION ALL SELECT 'patients', 'gender', gender, false FROM patients
    UNION ALL SELECT 'patients', 'anchor_age', anchor_age, read_int(anchor_age) IS NULL FROM patients
    UNION ALL SELECT 'admissions', 'subject_id', subject_id::VARCHAR, false FROM admissions
    UNION ALL SELECT 'admissions', 'hadm_id', hadm_id::VARCHAR, false FROM admissions
    UNION ALL SELECT 'admissions', 'admittime', admittime, read_timestamp(admittime) IS NULL FROM admissions
    UNION ALL SELECT 'admissions', 'dischtime', dischtime, read_timestamp(dischtime) IS NULL FROM admissions
    UNION ALL SELECT 'admissions', 'hospital_expire_flag', hospital_expire_flag, read_int(hospital_expire_flag) IS NULL
              FROM admissions
), required (table_name, column_name) AS (
    SELECT 'patients', unnest(['subject_id', 'gender', 'anchor_age'])
    UNION ALL SELECT 'admissions', unnest(['subject_id', 'hadm_id', 'admittime', 'dischtime', 'hospital_expire_flag'])
)
SELECT table_name, column_name, count(unreadable) AS n, count(unreadable) - count(value) AS nulls,
       count(*) FILTER (replace(value, ' ', '') = '') AS blanks, count(DISTINCT value) AS distinct_values,
       count(value) FILTER (unreadable) AS unreadable
FROM required LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
