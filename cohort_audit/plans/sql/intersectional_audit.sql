SELECT *, tp / greatest(tp + fn, 1) AS tpr, fp / greatest(fp + tn, 1) AS fpr,
       if(tp + fn = 0, NULL, sum(tp) OVER whole / sum(tp + fn) OVER whole - tpr) AS tpr_shortfall
FROM (SELECT model, gender, bucket_of(age) AS age_bucket, insurance,
             sum(is_tp)::BIGINT AS tp, sum(is_fp)::BIGINT AS fp, sum(is_fn)::BIGINT AS fn, sum(is_tn)::BIGINT AS tn
      FROM judged LEFT JOIN stay_attributes USING (hadm_id)
      WHERE gender IN ('M', 'F')
      GROUP BY ALL)
WINDOW whole AS (PARTITION BY model)
