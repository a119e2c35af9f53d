-- One row per scorer and case, with null for a prediction that is not finite.
SELECT DISTINCT scorer, case_id, CASE WHEN isfinite(preds) THEN preds END AS preds
FROM scorecard_scores
