SELECT table_name, column_name, count(num_value) AS n_values,
       min(num_value) AS min_value, max(num_value) AS max_value,
       avg(num_value) AS mean_value, stddev_samp(num_value) AS std_value,
       quantile_cont(num_value, 0.25) AS q25,
       quantile_cont(num_value, 0.5) AS q50,
       quantile_cont(num_value, 0.75) AS q75
FROM ${raw_cells}
WHERE table_name != 'case_base' AND kind = 'number' AND NOT is_key
GROUP BY ALL
