SELECT * FROM decisions
QUALIFY row_number() OVER (PARTITION BY model, hadm_id ORDER BY scored_at DESC, prediction_id DESC) = 1
