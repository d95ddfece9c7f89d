-- A positive outscores as many negatives as its midrank among both labels exceeds that among the positives.
WITH contests AS (
    SELECT model, label, score, if(label = 1, gender, if(gender = 'M', 'F', 'M')) AS population FROM scored_by_gender
), wins AS (
    SELECT *, (rank() OVER mixed + count(*) OVER mixed - rank() OVER own - count(*) OVER own) / 2 AS outscored
    FROM contests
    WINDOW mixed AS (PARTITION BY model, population ORDER BY score),
           own AS (PARTITION BY model, population, label ORDER BY score)
)
SELECT model, population AS gender, positives, negatives, auc, aupr, cross_auc
FROM areas
LEFT JOIN (SELECT model, population, avg(outscored) FILTER (label = 1) / nullif(sum(1 - label), 0) AS cross_auc
           FROM wins
           GROUP BY ALL) USING (model, population)
WHERE population IN ('M', 'F')
