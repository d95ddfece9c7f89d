SELECT model, status, count(DISTINCT hadm_id) AS stays
FROM (SELECT model, hadm_id,
             CASE WHEN count(c.gender) = 0 THEN 'not_in_cohort'
                  WHEN count(*) FILTER (c.gender = p.gender) = 0 THEN 'gender_differs'
                  WHEN count(*) FILTER (c.label IS NOT DISTINCT FROM p.label) = 0 THEN 'label_differs'
                  ELSE 'matched' END AS status
      FROM latest_decisions p LEFT JOIN cohort c USING (hadm_id)
      GROUP BY model, hadm_id
      UNION ALL
      SELECT *, 'unscored' FROM (SELECT unnest((SELECT list(DISTINCT model) FROM predictions)), hadm_id FROM cohort
                                 EXCEPT SELECT model, hadm_id FROM predictions))
GROUP BY ALL
