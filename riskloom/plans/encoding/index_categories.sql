WITH levels AS (
    SELECT case_id, column_name, coalesce(text_value, 'nan') AS level_value, is_labelled
    FROM ${static_cells}
    WHERE table_name = 'static_0' AND kind = 'category' AND has_row
),
vocabularies AS (
    SELECT column_name, list(DISTINCT level_value ORDER BY level_value) AS known
    FROM levels
    WHERE is_labelled
    GROUP BY column_name
)
SELECT case_id, column_name, level_value,
       coalesce(list_position(known, level_value) - 1, len(known), 0)::INT AS code
FROM levels LEFT JOIN vocabularies USING (column_name)
