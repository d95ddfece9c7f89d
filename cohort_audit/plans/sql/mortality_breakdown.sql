SELECT concat_ws(',', if(grouping(gender) = 0, 'gender', NULL), if(grouping(age_bucket) = 0, 'age_bucket', NULL),
                 if(grouping(admission_type) = 0, 'admission_type', NULL)) AS grouped_by,
       gender, age_bucket, admission_type, count(*) AS stays, count(*) FILTER (label = 1) AS deaths,
       avg(label) AS mortality, avg(los_hours) AS mean_los_hours
FROM labelled
GROUP BY CUBE (gender, age_bucket, admission_type)
HAVING count(*) > 0
