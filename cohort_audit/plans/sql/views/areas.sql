-- Trapezoids under both curves, per model, for each population of rows that some job ranks.
WITH populations AS (
    SELECT 'all' AS population, * FROM scored
    UNION ALL SELECT gender, * FROM scored_by_gender
    UNION ALL SELECT 'decided', * FROM scored_by_gender WHERE prediction IN (0, 1)
), points AS (
    SELECT DISTINCT population, model, score, sum(label) OVER flagged AS tp, sum(1 - label) OVER flagged AS fp
    FROM populations
    WINDOW flagged AS (PARTITION BY population, model ORDER BY score DESC)
), strips AS (
    SELECT *, (fp - lag(fp, 1, 0) OVER curve) * (tp + lag(tp, 1, 0) OVER curve) / 2 AS roc,
           (tp - lag(tp, 1, 0) OVER curve)
               * (tp / (tp + fp) + lag(tp / (tp + fp), 1, tp / (tp + fp)) OVER curve) / 2 AS pr
    FROM points
    WINDOW curve AS (PARTITION BY population, model ORDER BY score DESC)
)
SELECT population, model, max(tp)::BIGINT AS positives, max(fp)::BIGINT AS negatives,
       CASE WHEN positives = 0 THEN 0 WHEN negatives = 0 THEN 1 ELSE sum(roc) / positives / negatives END AS auc,
       CASE WHEN positives = 0 THEN 0 WHEN negatives = 0 THEN 1 ELSE sum(pr) / positives END AS aupr
FROM strips
GROUP BY population, model
