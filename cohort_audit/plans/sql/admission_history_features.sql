WITH timed AS (SELECT DISTINCT hadm_id, subject_id, admittime
               FROM stays WHERE subject_id IS NOT NULL AND admittime IS NOT NULL)
SELECT s.hadm_id, s.subject_id, count(e.hadm_id) AS prior_stays,
       count(*) FILTER (e.admittime >= s.admittime - INTERVAL 365 DAY) AS prior_stays_365d,
       min(epoch_us(s.admittime) - epoch_us(e.admittime)) / 86400e6 AS days_since_previous
FROM timed s LEFT JOIN timed e ON e.subject_id = s.subject_id AND e.admittime < s.admittime
GROUP BY ALL
