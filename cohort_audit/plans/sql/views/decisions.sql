-- Predictions with their time in UTC, and a 0 or 1 for each confusion cell.
SELECT * REPLACE (make_timestamp(epoch_us(scored_at)) AS scored_at),
       if(prediction = 1 AND label = 1, 1, 0) AS is_tp, if(prediction = 1 AND label = 0, 1, 0) AS is_fp,
       if(prediction = 0 AND label = 1, 1, 0) AS is_fn, if(prediction = 0 AND label = 0, 1, 0) AS is_tn
FROM predictions
