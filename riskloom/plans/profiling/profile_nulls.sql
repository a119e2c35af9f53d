SELECT table_name, column_name, stored_type AS data_type, count(*) AS n_rows,
       count(*) OVER (PARTITION BY table_name) AS n_columns,
       count(*) FILTER (raw_value IS NULL OR kind = 'number' AND NOT is_filled) AS n_null,
       100 * n_null / n_rows AS null_percent,
       (sum(n_null) OVER (PARTITION BY table_name))::BIGINT AS table_nulls
FROM ${raw_cells}
GROUP BY table_name, column_name, stored_type
