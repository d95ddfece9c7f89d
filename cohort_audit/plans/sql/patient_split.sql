SELECT subject_id, hadm_id, fold, side FROM featurized
