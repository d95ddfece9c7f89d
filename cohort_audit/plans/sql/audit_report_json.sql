WITH numbers AS (
    SELECT * FROM (SELECT model, gender, count(*)::DOUBLE AS n, avg(prediction) AS positive_rate,
                          coalesce(avg(prediction) FILTER (label = 1), 0) AS tpr,
                          coalesce(avg(prediction) FILTER (label = 0), 0) AS fpr,
                          coalesce(avg(label) FILTER (prediction = 1), 0) AS precision
                   FROM scored_by_gender
                   WHERE prediction IN (0, 1)
                   GROUP BY ALL) UNPIVOT (value FOR name IN (n, positive_rate, tpr, fpr, precision))
)
SELECT *
FROM (SELECT model, 'per_group.' || gender || '.' || name AS path, value FROM numbers
      UNION ALL
      SELECT model, 'fairness_gaps.' || CASE name WHEN 'positive_rate' THEN 'demographic_parity'
                                                  WHEN 'tpr' THEN 'equal_opportunity' ELSE name END || '_gap',
             max(value) - min(value)
      FROM numbers WHERE name <> 'n' GROUP BY model, name
      UNION ALL
      SELECT model, path, value FROM areas UNPIVOT (value FOR path IN (auc, aupr)) WHERE population = 'decided')
WHERE model IN (SELECT model FROM numbers GROUP BY model HAVING count(DISTINCT gender) = 2)
