-- The core values, together with the other two tax registries and the second bureau.
SELECT * FROM ${core_values}
UNION ALL
SELECT 'tax_registry_b_1' AS table_name, *
FROM (SELECT [case_id, num_group1, 0] AS row_key, COLUMNS(*)::VARCHAR FROM tax_registry_b_1)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'tax_registry_c_1' AS table_name, *
FROM (SELECT [case_id, num_group1, 0] AS row_key, COLUMNS(*)::VARCHAR FROM tax_registry_c_1)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'credit_bureau_b_1' AS table_name, *
FROM (SELECT [case_id, num_group1, 0] AS row_key, COLUMNS(*)::VARCHAR FROM credit_bureau_b_1)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'credit_bureau_b_2' AS table_name, *
FROM (SELECT [case_id, num_group1, num_group2] AS row_key, COLUMNS(*)::VARCHAR FROM credit_bureau_b_2)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
