WITH dealt AS (
    SELECT target, (row_number() OVER (ORDER BY target) - 1) % 4 AS fold
    FROM case_base
    WHERE target IN (0, 1)
)
SELECT fold::INT AS fold, count(target) AS n_valid, count(*) FILTER (target = 1) AS n_valid_defaults,
       (sum(n_valid) OVER () - n_valid)::BIGINT AS n_train,
       (sum(n_valid_defaults) OVER () - n_valid_defaults)::BIGINT AS n_train_defaults
FROM range(4) folds(fold) LEFT JOIN dealt USING (fold)
GROUP BY folds.fold
