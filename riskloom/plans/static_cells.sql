-- One row per base case and static column, null where the case has no row or no usable value.
WITH stored AS (
    SELECT DISTINCT * FROM ${raw_cells} WHERE table_name LIKE 'static%' AND NOT is_key
),
names AS (
    SELECT table_name, column_name, kind, row_number() OVER (ORDER BY table_name, column_no) AS place
    FROM (SELECT DISTINCT table_name, column_name, column_no, kind FROM stored)
),
slots AS (
    SELECT case_id, week_num, target, unnest((SELECT list(names) FROM names), recursive := true)
    FROM case_base
)
SELECT slots.*, coalesce(target IN (0, 1), false) AS is_labelled, row_key IS NOT NULL AS has_row,
       num_value, text_value, coalesce(is_filled, false) AS is_filled
FROM slots LEFT JOIN stored USING (case_id, column_name)
