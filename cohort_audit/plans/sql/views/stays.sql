SELECT *, (floor(epoch(dischtime)) - floor(epoch(admittime))) / 3600 AS los_hours
FROM (SELECT * REPLACE (read_timestamp(admittime) AS admittime, read_timestamp(dischtime) AS dischtime),
             read_int(hospital_expire_flag) AS label
      FROM admissions)
