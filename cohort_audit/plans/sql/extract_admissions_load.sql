SELECT extract_id, subject_id, hadm_id, admittime, dischtime, hospital_expire_flag, ragged
FROM delivered_rows
WHERE table_name = 'admissions'
