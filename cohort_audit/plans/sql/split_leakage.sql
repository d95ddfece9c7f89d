WITH by_stay AS (SELECT subject_id, gender, fold_of(hadm_id) = 0 AS is_test FROM featurized)
SELECT gender, count(*) FILTER (NOT is_test) AS train_rows, count(*) FILTER (is_test) AS test_rows,
       count(*) FILTER (leaked) AS leaked_rows, count(DISTINCT subject_id) FILTER (is_test) AS test_patients,
       count(DISTINCT subject_id) FILTER (leaked) AS leaked_patients,
       leaked_rows / greatest(test_rows, 1) AS leaked_share
FROM (SELECT *, is_test AND subject_id IN (SELECT subject_id FROM by_stay WHERE NOT is_test) AS leaked FROM by_stay)
GROUP BY gender
