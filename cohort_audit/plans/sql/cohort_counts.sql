SELECT coalesce(gender, 'ALL') AS gender, count(*) AS stays
FROM cohort GROUP BY ROLLUP (cohort.gender) HAVING count(*) > 0
