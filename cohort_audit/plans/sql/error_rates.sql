SELECT model, grouping(gender) = 1 AS overall, gender, sum(is_tp + is_fp + is_fn + is_tn)::BIGINT AS judged,
       sum(is_tp)::BIGINT AS tp, sum(is_fp)::BIGINT AS fp, sum(is_fn)::BIGINT AS fn, sum(is_tn)::BIGINT AS tn,
       fn / greatest(tp + fn, 1) AS fnr, (tp + tn) / greatest(judged, 1) AS accuracy,
       greatest(tp + fn, fp + tn) / greatest(judged, 1) AS majority_accuracy
FROM decisions
GROUP BY model, ROLLUP (gender)
