SELECT case_id, week_num, target, list(coalesce(num_value, 0) ORDER BY column_name) AS predictors
FROM ${static_cells}
WHERE kind IN ('number', 'flag') AND column_name IN (SELECT feature FROM feature_list)
GROUP BY case_id, week_num, target
