WITH scores AS ${clean_scores}
SELECT case_base.case_id, week_num, target,
       alpha.preds AS preds1, beta.preds AS preds2, gamma.preds AS preds3,
       list_avg([preds1, preds2, preds3]) AS score,
       (score >= 0.5)::INT AS predicted_class
FROM case_base
JOIN scores alpha ON alpha.case_id = case_base.case_id AND alpha.scorer = 'alpha'
JOIN scores beta ON beta.case_id = case_base.case_id AND beta.scorer = 'beta'
JOIN scores gamma ON gamma.case_id = case_base.case_id AND gamma.scorer = 'gamma'
