WITH groups AS (
    SELECT model, pct, male, count(*) AS n, sum(flag) AS flagged, count(*) FILTER (flag = label) AS correct,
           coalesce(avg(flag) FILTER (label = 1), 0) AS tpr, coalesce(avg(flag) FILTER (label = 0), 0) AS fpr,
           coalesce(avg(label) FILTER (flag = 1), 0) AS precision
    FROM flags
    GROUP BY ALL
)
SELECT model, pct AS threshold_pct, (m.flagged + f.flagged)::BIGINT AS flagged,
       (m.correct + f.correct) / (m.n + f.n) AS accuracy,
       m.tpr AS tpr_m, f.tpr AS tpr_f, abs(m.flagged / m.n - f.flagged / f.n) AS demographic_parity_gap,
       abs(m.tpr - f.tpr) AS equal_opportunity_gap, abs(m.fpr - f.fpr) AS fpr_gap,
       abs(m.precision - f.precision) AS precision_gap
FROM groups m JOIN groups f USING (model, pct)
WHERE m.male AND NOT f.male
