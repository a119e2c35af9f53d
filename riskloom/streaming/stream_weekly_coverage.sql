SELECT week_num, column_name, count(*) AS n_rows, count(*) FILTER (is_filled) AS n_filled,
       n_filled / n_rows AS filled_share
FROM ${static_cells}
WHERE table_name = 'static_cb_0' AND has_row
GROUP BY week_num, column_name
