SELECT *, (floor(epoch(dischtime)) - floor(epoch(admittime))) / 3600 AS los_hours
FROM (SELECT DISTINCT * REPLACE (read_timestamp(admittime) AS admittime, read_timestamp(dischtime) AS dischtime,
                                 make_timestamp(epoch_us(changed_at)) AS changed_at),
             read_int(hospital_expire_flag) AS label
      FROM admission_changes
      WHERE op IN ('upsert', 'delete'))
