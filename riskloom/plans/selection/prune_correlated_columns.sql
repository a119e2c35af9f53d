WITH numbers AS (
    SELECT *, count(*) FILTER (NOT is_filled) OVER (PARTITION BY column_name) AS bucket
    FROM ${static_cells}
    WHERE table_name = 'static_0' AND kind = 'number' AND is_labelled AND has_row
),
counts AS (
    SELECT column_name, bucket AS null_count, count(DISTINCT num_value) AS n_distinct
    FROM numbers
    GROUP BY ALL
)
SELECT column_name, null_count, n_distinct, leader,
       row_number() OVER (PARTITION BY leader ORDER BY n_distinct DESC, turn) = 1 AS kept
FROM counts JOIN ${column_leaders} USING (column_name)
