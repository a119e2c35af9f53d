SELECT case_id, count(*)::INT AS n_scorers, n_scorers = 3 AS is_complete,
       CASE WHEN is_complete THEN avg(preds) END AS score
FROM ${clean_scores}
WHERE scorer IN ('alpha', 'beta', 'gamma')
GROUP BY case_id
