SELECT gender, age_bucket, count(*) AS discharges, count(*) FILTER (returned) AS readmitted,
       readmitted / discharges AS rate
FROM (SELECT *, EXISTS (SELECT 1 FROM stays s
                        WHERE s.subject_id = d.subject_id AND s.hadm_id <> d.hadm_id
                          AND s.admittime > d.dischtime AND s.admittime <= d.dischtime + INTERVAL 720 HOUR) AS returned
      FROM featurized d
      WHERE label = 0)
GROUP BY gender, age_bucket
