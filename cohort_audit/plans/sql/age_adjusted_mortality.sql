SELECT admit_year, sum(m)::BIGINT AS n_m, sum(f)::BIGINT AS n_f,
       sum(died_m) / nullif(sum(m), 0) AS crude_m, sum(died_f) / nullif(sum(f), 0) AS crude_f,
       sum(died_m / m * n) FILTER (shared) / sum(n) FILTER (shared) AS adjusted_m,
       sum(died_f / f * n) FILTER (shared) / sum(n) FILTER (shared) AS adjusted_f,
       sum(died_f * (m - died_m) / n) / nullif(sum((f - died_f) * died_m / n), 0) AS odds_ratio
FROM (SELECT year(admittime)::INTEGER AS admit_year, count(*) AS n,
             count(*) FILTER (gender = 'M') AS m, count(*) FILTER (gender = 'M' AND label = 1) AS died_m,
             count(*) FILTER (gender = 'F') AS f, count(*) FILTER (gender = 'F' AND label = 1) AS died_f,
             m > 0 AND f > 0 AS shared
      FROM labelled
      GROUP BY admit_year, age_bucket)
GROUP BY admit_year
