SELECT model, age_bucket, m / sum(m) OVER whole AS share_m, f / sum(f) OVER whole AS share_f, recall_m, recall_f,
       (share_m - share_f) * (recall_m + recall_f) / 2 AS mix_effect,
       (recall_m - recall_f) * (share_m + share_f) / 2 AS rate_effect
FROM (SELECT model, bucket_of(age) AS age_bucket, count(*) FILTER (gender = 'M') AS m,
             count(*) FILTER (gender = 'F') AS f,
             avg(prediction) FILTER (gender = 'M') AS recall_m, avg(prediction) FILTER (gender = 'F') AS recall_f
      FROM deaths
      GROUP BY ALL)
WHERE age_bucket IS NOT NULL AND m > 0 AND f > 0
WINDOW whole AS (PARTITION BY model)
