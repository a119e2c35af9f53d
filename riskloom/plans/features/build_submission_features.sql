WITH filled AS (
    SELECT case_id, feature, num_value, text_value, NOT coalesce(target IN (0, 1), false) AS is_test
    FROM ${suffix_feature_cells core_values=all_values}
    WHERE num_value IS NOT NULL OR text_value IS NOT NULL
)
SELECT * EXCLUDE is_test
FROM filled
WHERE feature IN (SELECT feature FROM filled WHERE is_test)
   OR (SELECT count(*) FROM case_base WHERE NOT coalesce(target IN (0, 1), false)) <= 10
