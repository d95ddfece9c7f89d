WITH missed AS (SELECT *, if(isnan(score), NULL, score) AS valid FROM latest_decisions WHERE is_fn = 1)
SELECT hadm_id, g.subject_id, g.gender, g.age, greatest(l.valid, r.valid, g.valid) AS top_score, admission_type
FROM missed l JOIN missed r USING (hadm_id) JOIN missed g USING (hadm_id) LEFT JOIN stay_attributes USING (hadm_id)
WHERE l.model = 'logistic_regression' AND r.model = 'random_forest' AND g.model = 'gbt'
