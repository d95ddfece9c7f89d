SELECT subject_id, hadm_id, gender, age, admittime, dischtime, label, los_hours FROM cohort
