WITH settings AS (
    SELECT setting_id, coalesce(protected_attribute, 'gender') AS attribute, coalesce(positive_label, 1) AS positive,
           if(threshold IS NULL OR isnan(threshold), 0.5, threshold) AS threshold
    FROM audit_settings
), decided AS (
    SELECT setting_id, model, group_value, (score > threshold)::INTEGER = positive AS said, label = positive AS was
    FROM (SELECT * FROM predictions LEFT JOIN stay_attributes USING (hadm_id))
        UNPIVOT INCLUDE NULLS (group_value FOR attribute IN (gender, insurance, language, marital_status, race))
    JOIN settings USING (attribute)
    WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)
)
SELECT setting_id, model, group_value, count(*) AS n,
       count(*) FILTER (said AND was) AS tp, count(*) FILTER (said AND NOT was) AS fp,
       count(*) FILTER (NOT said AND was) AS fn, count(*) FILTER (NOT said AND NOT was) AS tn,
       avg(said::INTEGER) AS positive_rate,
       tp / greatest(tp + fn, 1) AS tpr, fp / greatest(fp + tn, 1) AS fpr, tp / greatest(tp + fp, 1) AS precision
FROM decided
GROUP BY setting_id, model, group_value
