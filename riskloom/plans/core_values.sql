-- One row per value of the base table and the core tables, as text.
SELECT 'case_base' AS table_name, *
FROM (SELECT [case_id, 0, 0] AS row_key, COLUMNS(*)::VARCHAR FROM case_base)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'static_0' AS table_name, *
FROM (SELECT [case_id, 0, 0] AS row_key, COLUMNS(*)::VARCHAR FROM static_0)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'static_cb_0' AS table_name, *
FROM (SELECT [case_id, 0, 0] AS row_key, COLUMNS(*)::VARCHAR FROM static_cb_0)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'applprev_1' AS table_name, *
FROM (SELECT [case_id, num_group1, 0] AS row_key, COLUMNS(*)::VARCHAR FROM applprev_1)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'person_1' AS table_name, *
FROM (SELECT [case_id, num_group1, 0] AS row_key, COLUMNS(*)::VARCHAR FROM person_1)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'tax_registry_a_1' AS table_name, *
FROM (SELECT [case_id, num_group1, 0] AS row_key, COLUMNS(*)::VARCHAR FROM tax_registry_a_1)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'credit_bureau_a_1' AS table_name, *
FROM (SELECT [case_id, num_group1, 0] AS row_key, COLUMNS(*)::VARCHAR FROM credit_bureau_a_1)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'credit_bureau_a_2' AS table_name, *
FROM (SELECT [case_id, num_group1, num_group2] AS row_key, COLUMNS(*)::VARCHAR FROM credit_bureau_a_2)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
