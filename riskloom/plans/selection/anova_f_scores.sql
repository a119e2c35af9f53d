WITH filled AS (
    SELECT column_name, 0 AS chunk, target, coalesce(num_value, 0) AS x
    FROM ${static_cells}
    WHERE kind = 'number'
)
SELECT column_name, mean_repaid, mean_default, f_score FROM ${f_per_chunk}
