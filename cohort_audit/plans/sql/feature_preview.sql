SELECT subject_id, gender, label, [age_bucket::DOUBLE, los_hours] AS features
FROM featurized
ORDER BY subject_id, hadm_id, gender, age
LIMIT 5
