WITH groups AS (
    SELECT model, strategy, gender, count(*) AS n,
           count(*) FILTER (flag AND label = 1) AS tp, count(*) FILTER (flag AND label = 0) AS fp,
           count(*) FILTER (NOT flag AND label = 1) AS fn, count(*) FILTER (NOT flag AND label = 0) AS tn,
           tp / greatest(tp + fn, 1) AS tpr, fp / greatest(fp + tn, 1) AS fpr, tp / greatest(tp + fp, 1) AS precision
    FROM (SELECT *, unnest(['shared', 'per_gender']) AS strategy, unnest([score > 0.5, score >= cutoff]) AS flag
          FROM scored_by_gender JOIN cutoffs USING (model, gender)
          WHERE tuned_on = 'train' AND fold_of(subject_id) = 0)
    GROUP BY model, strategy, gender
)
SELECT model, strategy, a.gender, a.tp, a.fp, a.fn, a.tn, (a.tp + a.tn + b.tp + b.tn) / (a.n + b.n) AS accuracy,
       abs((a.tp + a.fp) / a.n - (b.tp + b.fp) / b.n) AS demographic_parity_gap,
       abs(a.tpr - b.tpr) AS equal_opportunity_gap,
       abs(a.fpr - b.fpr) AS fpr_gap, abs(a.precision - b.precision) AS precision_gap
FROM groups a JOIN groups b USING (model, strategy)
WHERE a.gender <> b.gender
