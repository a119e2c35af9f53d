WITH scored AS (SELECT *, (week_num % 5 + 5) % 5 AS part FROM ${labelled_scores})
SELECT scorer, part::INT AS fold, n_cases, folds.auc AS fold_auc,
       max(folds.auc) OVER (PARTITION BY scorer) AS max_fold_auc, pooled.auc AS pooled_auc
FROM ${auc_per_part} folds JOIN ${roc_auc} pooled USING (scorer)
