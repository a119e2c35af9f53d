-- Each scorer's finite predictions for labelled cases.
SELECT scorer, case_id, preds, week_num, target
FROM ${clean_scores} JOIN case_base USING (case_id)
WHERE preds IS NOT NULL AND target IN (0, 1)
