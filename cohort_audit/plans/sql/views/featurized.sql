SELECT *, bucket_of(age) AS age_bucket, fold_of(subject_id) AS fold, if(fold = 0, 'test', 'train') AS side
FROM cohort
WHERE los_hours IS NOT NULL
