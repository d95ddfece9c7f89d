SELECT DISTINCT hadm_id, admission_type, insurance, language, marital_status, race, admit_provider_id FROM admissions
