WITH counts AS (
    SELECT column_name,
           count(*) FILTER (is_labelled) AS n_train,
           count(*) FILTER (NOT is_labelled) AS n_test,
           count(*) FILTER (is_labelled AND is_filled) AS n_train_filled,
           count(*) FILTER (NOT is_labelled AND is_filled) AS n_test_filled
    FROM ${static_cells}
    GROUP BY column_name
)
SELECT column_name, n_train_filled, n_test_filled,
       n_test > 10 AND n_test_filled = 0 AS drop_empty,
       n_test_filled < n_train_filled / 2 AS drop_count,
       2 * n_test_filled * n_train < n_train_filled * n_test AS drop_rate
FROM counts
