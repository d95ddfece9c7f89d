SELECT DISTINCT model, score AS cutoff, sum(label) OVER flagged::BIGINT AS tp,
       sum(1 - label) OVER flagged::BIGINT AS fp,
       tp / greatest(sum(label) OVER whole, 1) AS tpr, fp / greatest(sum(1 - label) OVER whole, 1) AS fpr,
       tp / (tp + fp) AS precision
FROM scored
WINDOW whole AS (PARTITION BY model), flagged AS (PARTITION BY model ORDER BY score DESC)
