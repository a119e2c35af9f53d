WITH numbers AS (SELECT * FROM ${static_cells} WHERE kind = 'number'),
scored AS (
    SELECT column_name AS scorer, week_num AS part, target, num_value AS preds
    FROM numbers
    WHERE is_labelled AND is_filled
)
SELECT column_name, coalesce(n_weeks, 0) AS n_weeks, mean_gini, slope, residual_std, stability
FROM (SELECT DISTINCT column_name FROM numbers)
LEFT JOIN ${stability_over_parts} ON scorer = column_name
