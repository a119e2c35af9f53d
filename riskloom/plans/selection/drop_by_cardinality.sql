SELECT table_name, column_name, count(*) AS n_levels, n_levels BETWEEN 2 AND 200 AS kept
FROM ${category_value_counts}
GROUP BY table_name, column_name
