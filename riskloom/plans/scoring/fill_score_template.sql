SELECT case_id, preds AS score
FROM score_template LEFT JOIN (SELECT * FROM ${clean_scores} WHERE scorer = 'alpha') USING (case_id)
