WITH ranges AS (
    SELECT table_name, column_name, stored_type, min(num_value) AS lo, max(num_value) AS hi
    FROM ${raw_cells}
    WHERE table_name IN ('static_0', 'applprev_1', 'credit_bureau_a_1') AND kind = 'number'
    GROUP BY ALL
)
SELECT table_name, column_name, stored_type,
       CASE WHEN lo IS NULL THEN stored_type
            WHEN stored_type = 'double' AND greatest(-lo, hi) < 3.4028234663852886e38 THEN 'float'
            WHEN stored_type = 'double' THEN 'double'
            WHEN lo > -128 AND hi < 127 THEN 'tinyint'
            WHEN lo > -32768 AND hi < 32767 THEN 'smallint'
            WHEN lo > -2147483648 AND hi < 2147483647 THEN 'int'
            ELSE 'bigint' END AS narrow_type,
       lo AS min_value, hi AS max_value
FROM ranges
