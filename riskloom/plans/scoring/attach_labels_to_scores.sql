SELECT scorer, case_id, preds, week_num, target FROM ${clean_scores} JOIN case_base USING (case_id)
