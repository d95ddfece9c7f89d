SELECT subject_id, hadm_id, gender, age, admittime, dischtime, label, los_hours,
       age_bucket::DOUBLE AS age_bucket, [age_bucket::DOUBLE, los_hours] AS features
FROM featurized
