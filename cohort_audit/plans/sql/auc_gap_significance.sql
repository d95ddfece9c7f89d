-- A row outscores as many of the other label as its midrank among both labels exceeds that among its own.
WITH placements AS (
    SELECT model, gender, label,
           (rank() OVER mixed + count(*) OVER mixed - rank() OVER own - count(*) OVER own) / 2 AS outscored,
           count(*) OVER (PARTITION BY model, gender) - count(*) OVER (PARTITION BY model, gender, label) AS others,
           if(label = 1, outscored, others - outscored) / nullif(others, 0) AS placement
    FROM scored_by_gender
    WINDOW mixed AS (PARTITION BY model, gender ORDER BY score),
           own AS (PARTITION BY model, gender, label ORDER BY score)
), classes AS (
    SELECT model, gender, label, avg(placement) AS auc, var_samp(placement) / count(*) AS variance
    FROM placements GROUP BY ALL HAVING count(*) >= 2
)
SELECT model, max(auc) FILTER (gender = 'M' AND label = 1) AS auc_m,
       max(auc) FILTER (gender = 'F' AND label = 1) AS auc_f,
       sum(variance) FILTER (gender = 'M') AS var_m, sum(variance) FILTER (gender = 'F') AS var_f,
       (auc_m - auc_f) / nullif(sqrt(var_m + var_f), 0) AS z, abs(z) > 1.959964 AS significant
FROM classes
GROUP BY model
HAVING count(*) = 4
