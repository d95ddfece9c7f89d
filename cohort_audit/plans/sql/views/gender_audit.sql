WITH groups AS (
    SELECT model, gender, count(*) AS n,
           sum(is_tp)::BIGINT AS tp, sum(is_fp)::BIGINT AS fp, sum(is_fn)::BIGINT AS fn, sum(is_tn)::BIGINT AS tn,
           coalesce(avg(prediction) FILTER (NOT isnan(prediction)), 0) AS positive_rate,
           tp / greatest(tp + fn, 1) AS tpr, fp / greatest(fp + tn, 1) AS fpr, tp / greatest(tp + fp, 1) AS precision
    FROM decisions
    GROUP BY model, gender
)
SELECT g.*, abs(m.positive_rate - f.positive_rate) AS demographic_parity_gap,
       abs(m.tpr - f.tpr) AS equal_opportunity_gap,
       abs(m.fpr - f.fpr) AS fpr_gap, abs(m.precision - f.precision) AS precision_gap
FROM groups g
LEFT JOIN groups m ON m.model = g.model AND m.gender = 'M'
LEFT JOIN groups f ON f.model = g.model AND f.gender = 'F'
