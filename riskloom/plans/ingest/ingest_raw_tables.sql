SELECT table_name, column_name,
       CASE WHEN kind = 'date' THEN 'date'
            WHEN column_name[-1] IN ('a', 'p') THEN 'double'
            ELSE stored_type END AS data_type,
       count(*) AS n_rows,
       count(*) FILTER (NOT is_filled) AS n_null,
       count(raw_value) FILTER (NOT is_filled) AS n_rejected
FROM ${raw_cells}
GROUP BY ALL
