SELECT model, hadm_id, prediction_id, subject_id, gender, age, label, score, prediction, scored_at FROM latest_decisions
