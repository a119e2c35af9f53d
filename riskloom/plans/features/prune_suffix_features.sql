WITH numbers AS (
    SELECT case_id, feature AS column_name, place, num_value,
           count(*) FILTER (num_value IS NULL) OVER (PARTITION BY feature) AS bucket
    FROM ${suffix_feature_cells}
    WHERE target IN (0, 1) AND NOT is_text
),
counts AS (
    SELECT column_name, bucket AS null_count, count(DISTINCT round(num_value, 6)) AS n_distinct
    FROM numbers
    GROUP BY ALL
)
SELECT column_name AS feature, null_count, leader,
       row_number() OVER (PARTITION BY leader ORDER BY n_distinct DESC, turn) = 1 AS kept
FROM counts JOIN ${column_leaders} USING (column_name)
