WITH scored AS (SELECT *, week_num AS part FROM ${labelled_scores})
SELECT scorer, part AS week_num, n_cases, n_defaults, 2 * auc - 1 AS gini FROM ${auc_per_part}
