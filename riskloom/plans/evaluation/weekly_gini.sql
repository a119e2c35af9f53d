WITH scored AS (SELECT *, week_num AS part FROM ${labelled_scores})
SELECT scorer, part AS week_num,
       (row_number() OVER (PARTITION BY scorer ORDER BY part) - 1)::INT AS week_index,
       n_cases, n_defaults, 2 * auc - 1 AS gini
FROM ${auc_per_part}
WHERE auc IS NOT NULL
