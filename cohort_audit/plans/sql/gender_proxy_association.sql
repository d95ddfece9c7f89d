SELECT attribute, n, count(*) AS levels,
       if(all_m IN (0, n), 0,
          sum(pow(m - size * all_m / n, 2) / (size * all_m / n)
              + pow(size - m - size * (n - all_m) / n, 2) / (size * (n - all_m) / n))) AS chi_square,
       sqrt(chi_square / n) AS cramers_v
FROM (SELECT attribute, count(*) AS size, count(*) FILTER (gender = 'M') AS m,
             (SELECT count(*) FROM cohort) AS n, (SELECT count(*) FROM cohort WHERE gender = 'M') AS all_m
      FROM cohort UNPIVOT INCLUDE NULLS
          (value FOR attribute IN (admission_type, insurance, language, marital_status, race))
      GROUP BY attribute, value)
GROUP BY attribute, n, all_m
