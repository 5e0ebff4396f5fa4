-- Each run's distinct scores in the prediction file format.
SELECT DISTINCT run_id, patientunitstayid, score AS hospitaldischargestatus FROM model_scores
