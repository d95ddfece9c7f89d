SELECT b.*, sum(n * abs(death_rate - mean_score)) OVER whole / sum(n) OVER whole AS calibration_error, brier, log_loss
FROM (SELECT model, gender, least(floor(10 * score), 9)::INTEGER AS bin, count(*) AS n, sum(label)::BIGINT AS deaths,
             avg(score) AS mean_score, avg(label) AS death_rate
      FROM scored_by_gender GROUP BY ALL) b
JOIN (SELECT model, gender, avg(pow(score - label, 2)) AS brier,
             avg(-ln(greatest(if(label = 1, score, 1 - score), 1e-15))) AS log_loss
      FROM scored_by_gender GROUP BY ALL) USING (model, gender)
WINDOW whole AS (PARTITION BY model, gender)
