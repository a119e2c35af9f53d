WITH cells AS (
    SELECT DISTINCT case_id, column_name AS feature, kind = 'category' AS is_text, num_value, text_value
    FROM ${raw_cells}
    WHERE table_name = 'static_0' AND NOT is_key AND kind != 'date'
),
unscaled AS ${one_hot_cells}
SELECT case_id, list(CASE WHEN is_indicator THEN x ELSE z END ORDER BY column_name) AS features
FROM ${z_scores}
GROUP BY case_id
