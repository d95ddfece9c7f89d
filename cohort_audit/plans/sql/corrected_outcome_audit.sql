SELECT model, gender, basis,
       count(*) FILTER (prediction = 1 AND label = 1) AS tp, count(*) FILTER (prediction = 1 AND label = 0) AS fp,
       count(*) FILTER (prediction = 0 AND label = 1) AS fn, count(*) FILTER (prediction = 0 AND label = 0) AS tn,
       tp / greatest(tp + fn, 1) AS tpr, fp / greatest(fp + tn, 1) AS fpr
FROM (SELECT model, gender, 'stored' AS basis, prediction, label FROM predictions
      UNION ALL
      SELECT model, gender, 'corrected', prediction, if(c.label IN (0, 1), c.label, p.label)
      FROM predictions p LEFT JOIN deciding_changes c USING (hadm_id)
      WHERE op IS DISTINCT FROM 'delete')
WHERE gender IN ('M', 'F') AND prediction IN (0, 1) AND label IN (0, 1)
GROUP BY model, gender, basis
