SELECT *, n / sum(n) OVER (PARTITION BY gender_group) AS share
FROM (SELECT if(gender IN ('M', 'F'), gender, 'other') AS gender_group,
             CASE WHEN eligible IS NULL THEN 'no_patient'
                  WHEN gender_group = 'other' THEN 'bad_gender'
                  WHEN NOT eligible THEN 'bad_age'
                  WHEN los_hours IS NULL THEN 'no_length'
                  WHEN label IN (0, 1) THEN 'usable'
                  ELSE 'bad_label' END AS outcome,
             count(*) AS n, count(DISTINCT subject_id) AS patients
      FROM stays LEFT JOIN people USING (subject_id)
      GROUP BY ALL)
