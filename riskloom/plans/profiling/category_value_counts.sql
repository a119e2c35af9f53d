SELECT table_name, column_name, text_value AS level_value, count(*) AS n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY table_name, column_name) AS share
FROM ${raw_cells}
WHERE kind = 'category'
GROUP BY table_name, column_name, text_value
