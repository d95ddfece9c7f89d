SELECT *, (floor(epoch(dischtime)) - floor(epoch(admittime))) / 3600 AS los_hours
FROM (SELECT subject_id, a.hadm_id, p.gender, read_int(p.anchor_age) AS age, read_timestamp(a.admittime) AS admittime,
             read_timestamp(a.dischtime) AS dischtime, read_int(a.hospital_expire_flag) AS label
      FROM delivered_rows a JOIN delivered_rows p USING (subject_id)
      WHERE a.table_name = 'admissions' AND p.table_name = 'patients')
WHERE gender IN ('M', 'F') AND age BETWEEN 18 AND 95
