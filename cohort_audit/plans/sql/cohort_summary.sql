SELECT coalesce(gender, 'ALL') AS gender, count(*) AS stays, count(DISTINCT subject_id) AS patients,
       count(*) FILTER (label = 1) AS deaths, avg(label) FILTER (label IN (0, 1)) AS mortality,
       avg(age) AS mean_age, stddev_samp(age) AS sd_age, quantile_cont(los_hours, 0.25) AS los_p25,
       quantile_cont(los_hours, 0.5) AS los_median, quantile_cont(los_hours, 0.75) AS los_p75
FROM cohort
GROUP BY ROLLUP (cohort.gender)
HAVING count(*) > 0
