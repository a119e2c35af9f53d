WITH per_model AS (
    SELECT case_id, column_name, text_value, target, unnest(range(5)) AS model,
           CASE WHEN is_labelled THEN (week_num % 5 + 5) % 5 END::INT AS fold
    FROM ${static_cells}
    WHERE table_name = 'static_0' AND kind = 'category'
),
rated AS (
    SELECT *, coalesce(
        avg(target) FILTER (fold != model) OVER (PARTITION BY model, column_name, text_value),
        avg(target) FILTER (fold != model) OVER (PARTITION BY model, column_name)) AS rate
    FROM per_model
)
SELECT case_id, column_name, fold, avg(rate) AS rate
FROM rated
WHERE fold IS NULL OR fold = model
GROUP BY case_id, column_name, fold
