SELECT case_id, feature, num_value, text_value
FROM ${suffix_feature_cells}
WHERE num_value IS NOT NULL OR text_value IS NOT NULL
