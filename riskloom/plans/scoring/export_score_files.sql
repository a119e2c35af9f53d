SELECT scorer, case_id, preds AS score FROM ${clean_scores}
