WITH groups AS (
    SELECT model, race, count(*) AS n, avg(prediction) AS positive_rate,
           coalesce(avg(prediction) FILTER (label = 1), 0) AS tpr,
           coalesce(avg(prediction) FILTER (label = 0), 0) AS fpr,
           coalesce(avg(label) FILTER (prediction = 1), 0) AS precision
    FROM judged JOIN stay_attributes USING (hadm_id)
    GROUP BY ALL
)
SELECT model, a.race AS group_a, b.race AS group_b, a.n AS n_a, b.n AS n_b,
       a.positive_rate - b.positive_rate AS positive_rate_diff, a.tpr - b.tpr AS tpr_diff, a.fpr - b.fpr AS fpr_diff,
       a.precision - b.precision AS precision_diff,
       greatest(abs(positive_rate_diff), abs(tpr_diff), abs(fpr_diff), abs(precision_diff)) AS max_gap
FROM groups a JOIN groups b USING (model)
WHERE a.race < b.race
