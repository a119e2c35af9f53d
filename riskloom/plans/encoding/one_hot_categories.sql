WITH levels AS (
    SELECT DISTINCT case_id, row_key[2] AS num_group1, column_name,
           column_name || '_' || coalesce(text_value, 'nan') AS indicator
    FROM ${raw_cells}
    WHERE table_name = 'person_1' AND kind = 'category' AND column_name != 'contaddr_zipcode_807m'
),
indicators AS (
    SELECT indicator, (row_number() OVER (ORDER BY indicator) - 1)::INT AS place,
           (count(*) OVER ())::INT AS n_indicators
    FROM (SELECT indicator FROM levels UNION SELECT column_name || '_nan' FROM levels)
)
SELECT case_id, num_group1, n_indicators, list(place ORDER BY place) AS hot_positions
FROM levels JOIN indicators USING (indicator)
GROUP BY case_id, num_group1, n_indicators
