WITH trials AS (
    SELECT model, gender, unnest(['positive_rate', 'tpr', 'fpr', 'precision']) AS metric,
           unnest([prediction, if(label = 1, prediction, NULL), if(label = 0, prediction, NULL),
                   if(prediction = 1, label, NULL)]) AS hit
    FROM judged
    WHERE gender IN ('M', 'F')
)
SELECT model, metric, count(hit) FILTER (gender = 'M') AS n_m, count(hit) FILTER (gender = 'F') AS n_f,
       coalesce(avg(hit) FILTER (gender = 'M'), 0) AS rate_m, coalesce(avg(hit) FILTER (gender = 'F'), 0) AS rate_f,
       CASE WHEN n_m > 0 AND n_f > 0 AND avg(hit) NOT IN (0, 1)
            THEN (rate_m - rate_f) / sqrt(avg(hit) * (1 - avg(hit)) * (1 / n_m + 1 / n_f)) END AS z,
       abs(z) > 1.959964 AS significant
FROM trials
GROUP BY model, metric
