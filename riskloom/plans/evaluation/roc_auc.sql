WITH scored AS (SELECT *, 0 AS part FROM ${labelled_scores})
SELECT scorer, n_defaults, n_cases - n_defaults AS n_repaid, auc, 2 * auc - 1 AS gini
FROM ${auc_per_part}
