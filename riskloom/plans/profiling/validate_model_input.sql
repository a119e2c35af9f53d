WITH joined AS (SELECT * FROM case_base LEFT JOIN static_0 USING (case_id))
SELECT count(*) AS n_rows, count(DISTINCT case_id) AS n_cases,
       count(DISTINCT case_id) FILTER (copies > 1) AS n_repeated_cases,
       count(*) FILTER (case_id IS NULL OR week_num IS NULL) AS n_null_keys,
       count(*) FILTER (target = 0) AS n_repaid,
       count(*) FILTER (target = 1) AS n_defaults,
       count(*) FILTER (target IS NULL) AS n_unscored,
       count(*) FILTER (target NOT IN (0, 1)) AS n_bad_targets,
       (SELECT count(DISTINCT column_name) - 3 FROM information_schema.columns
        WHERE table_name IN ('case_base', 'static_0')) AS n_features,
       n_repeated_cases + n_null_keys + n_bad_targets = 0 AS is_valid
FROM (SELECT *, count(*) OVER (PARTITION BY case_id) AS copies FROM joined)
